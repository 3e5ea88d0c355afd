"""Jobs: each public ``*(spark, source_dir)`` function reads the tables it
needs from ``source_dir``, runs one job and returns its result DataFrame.
Jobs that write tables, reports or models put them in a fresh folder under
the session's work folder (see :mod:`mlweave.session`)."""
