"""Writers: tables, text reports and model folders."""
