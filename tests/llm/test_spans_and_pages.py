"""Personal data, secrets and main text.  All people, numbers and credentials
below are made up for the tests."""

import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from mlweave.llm import main_text, personal_data, secrets
from mlweave.llm.char_tagger import CharTagger, char_codes
from mlweave.llm.spans import Span
from mlweave.tables import load

PLAIN = {
    0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 2: r"[0-9]([\x20-]?[0-9])+",
    3: r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """The patterns as written, each followed by its condition."""
    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == 1:
            return all(int(p) <= 255 for p in value.split("."))
        if kind == 2:
            return 14 <= len(digits) <= 19 and sum(
                int(d) if k % 2 == 0 else (2 * int(d) - 9 * (int(d) > 4))
                for k, d in enumerate(reversed(digits))) % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15
    return {Span(m.start(), k, m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text)
            if holds(k, m[0])}


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet="ab.@+-1290 (%é", max_size=50))
def test_patterns_match_their_plain_form(text):
    assert set(personal_data.pattern_spans(text)) == plain_spans(text)


def test_patterns_on_the_table_and_on_long_runs(spark, sf_small):
    texts = [r.text or "" for r in load(spark, sf_small, "documents").select("text").collect()]
    numbers = ["card 4111 1111 1111 1111, 4111111111111112", "1.2.3.4.5.6.7.8 999.1.1.1 +1 (555) 010-9999"]
    for text in texts + numbers:
        assert set(personal_data.pattern_spans(text)) == plain_spans(text)
    assert personal_data.pattern_spans("a" * 10 ** 6 + "1" * 10 ** 6 + "@") == []


def test_gradient_is_exact():
    tagger = CharTagger.fresh(3, hidden=4, seed=2)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes = char_codes(["ab1@", "x 9"], 4)
    labels = np.array([[0, 1, 2, 2], [1, 0, 0, 0]])

    def loss():
        scores = tagger._emissions(tagger._states(codes, False)[0])[0]
        move = tagger.weights["move"]
        own = sum(scores[t, b, labels[b, t]] for t in range(4) for b in range(2)) + sum(
            move[labels[b, t], labels[b, t + 1]] for t in range(3) for b in range(2))
        return (tagger._marginals(scores)[0].sum() - own) / 2
    slope = tagger._gradient(codes, labels)
    for name, at in (("move", (0, 1)), ("out", (5, 2)), ("bias", (1,)), ("state", (1, 2, 3)),
                     ("state", (0, 0, 13)), ("input", (0, int(codes[0, 1]), 6))):
        kept = tagger.weights[name][at]
        tagger.weights[name][at] = kept + 1e-2
        up = loss()
        tagger.weights[name][at] = kept - 1e-2
        down = loss()
        tagger.weights[name][at] = kept
        assert slope[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-3)


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return personal_data.train_tagger(load(spark, f"{data_dir}/sf0.1", "documents"))


def test_tagger_finds_rewritten_values(tagger):
    finder = personal_data.Finder(tagger)
    texts = ["Thion erd the.34 @ mail7.example.com ond", "ther on (321) 555-7713 rethsh",
             "and for 97[.]51[.]17[.]173 the", "thing and onthe with of the other 12 of 5"]
    assert [[(s.order, t[s.start:s.end]) for s in added]
            for t, (_, added) in zip(texts, finder.find(texts), strict=True)] == [
        [(0, "the.34 @ mail7.example.com")], [(3, "(321) 555-7713")],
        [(1, "97[.]51[.]17[.]173")], []]


def test_long_addresses_are_found_at_every_place(tagger):
    """The address is made up for the test."""
    finder = personal_data.Finder(tagger)
    address = "first.last(@)department.university-hospital.example.org"
    words = "and the other thing was on their way to the house of reth " * 8
    texts = [f"{words[:200 + k]} {address} {words[:200]}" for k in range(96)]
    found = [[t[s.start:s.end] for s in added] for t, (_, added) in zip(texts, finder.find(texts),
                                                                        strict=True)]
    assert found.count([address]) >= 90


def test_addresses_in_words_are_found(tagger):
    """The addresses are made up for the test."""
    finder = personal_data.Finder(tagger)
    words = "and the other thing was on their way to the house of reth "
    for address in ("name at host dot com", "jane.doe at example dot com", "anna[at]web[dot]de",
                    "maria.lopez [at] uni-koeln [dot] de"):
        texts = [f"{words[k:]}{address} {words}" for k in range(48)]
        found = [[t[s.start:s.end] for s in added] for t, (_, added) in
                 zip(texts, finder.find(texts), strict=True)]
        assert found.count([address]) >= 44
    for text in ("She looked at the polka dot dress and the dot on the map.",
                 "At this point the dot product of a and b is at most one."):
        assert finder.find([text]) == [([], [])]


def test_long_texts_full_of_numbers(tagger, monkeypatch):
    """Texts are read in parts, with the same result as one by one."""
    monkeypatch.setattr(personal_data, "CHARS_AT_ONCE", 3000)
    finder = personal_data.Finder(tagger)
    texts = ["", "row 17 has 4 of 9 items, " * 400 + "call (321) 555-7713 now", "a 1", "b 2 " * 500, ""]
    found = finder.find(texts)
    assert found == [finder.find([t])[0] for t in texts]
    assert any(texts[1][s.start:s.end] == "(321) 555-7713" for s in found[1][1])


def test_windows_are_joined_to_one_span():
    class Signs:
        """Labels ``x``, brackets and ``@`` as an address."""

        def probabilities(self, codes):
            own = np.isin(codes, char_codes(["x@()"], 4))
            return np.stack([~own, own], axis=2).astype(float)

    for before in range(0, 96, 5):
        for half in (20, 45, 400):
            text = "a " * 100 + " " * before + "x" * half + "(@)" + "x" * half + " a" * 100
            start = 200 + before
            assert personal_data.Finder(Signs()).find([text])[0][1] == [
                Span(start, 0, start + 2 * half + 3)]


def test_tagger_leaves_clean_texts_alone(spark, tagger, sf_mid):
    docs = load(spark, sf_mid, "documents").where("not text rlike '[0-9]{3}|@'")
    assert personal_data.personal_data(docs, tagger).where("spans <> ''").count() == 0


def test_redaction_and_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "mail a.b@example.com now", "x"), (None, None, "y"), (3, "", None)],
        "doc_id long, text string, spans string")
    assert personal_data.redact(docs, None).collect() == [
        (1, "mail <EMAIL> now", "x"), (None, None, "y"), (3, "", None)]
    found = personal_data.personal_data(docs, None).collect()
    assert [(r.doc_id, r.n_email, r.spans) for r in found] == [
        (1, 1, "email:5:20"), (None, 0, ""), (3, 0, "")]
    assert personal_data.train_tagger(docs.where("false")) is None
    assert personal_data.redacted("abcdef", [Span(1, 0, 3), Span(2, 2, 5)]) == "a<EMAIL>f"


def test_secret_patterns_match_their_plain_form(spark, sf_small):
    texts = [r.text or "" for r in load(spark, sf_small, "documents").select("text").collect()]
    texts += ["API_KEY: 'abcdef12' passwd=short passſword=abcdefgh", "AKIA" + "A1" * 8 + " AKIAX",
              "TOKEN = \"" + "0f" * 12 + "\" deadbeef" * 3, "secret==abcdef"]
    for text in texts:
        want = {Span(m.start(), 0, m.end()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 6}
        want |= {Span(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
                 if len(m[0]) >= 20}
        want |= {Span(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text)
                 if len(m[0]) >= 24}
        assert set(secrets.find_secrets(text)[0]) == want


def test_guess_cost_orders_passwords():
    weak = ["password123", "Summer2024!", "qwertyuiop", "aaaaaaaaaaaaaaaa", "monkeymonkey", "1999-12-31"]
    strong = ["x7Gk9!pQz2Lm", "V#4vn0_kk2!xQ", "9fQ2LmZ0rT8w"]
    assert max(map(secrets.guess_bits, weak)) < 25 < secrets.HARD_BITS < min(
        map(secrets.guess_bits, strong))
    assert secrets.guess_bits("") == 0
    assert secrets.guess_bits("aB3$" * 5) < secrets.guess_bits("aB3$") + 5
    assert secrets.guess_bits("k9Q!" + "zR4#pW7x" * 2000) > 0


def test_random_passwords_of_eight_characters_are_hard():
    """The passwords are made up for the test."""
    rng = np.random.default_rng(11)
    for signs in ("abcdefghijklmnopqrstuvwxyz", "abcdefghijkmnpqrstuvwxyzABCDEFGHKLMNPQRSTUVWXYZ23456789!#$%&*+"):
        values = ["".join(rng.choice(list(signs), 8)) for _ in range(500)]
        assert np.mean([secrets.guess_bits(v) >= secrets.HARD_BITS for v in values]) > 0.97
    weak = ["Password123!", "Winter2024!", "changeme123", "P@ssw0rd!", "dragon1990", "football2020"]
    assert max(map(secrets.guess_bits, weak)) < secrets.HARD_BITS
    assert secrets.find_secrets("password = aB3$xK9!")[1] == [Span(11, 3, 19)]


@pytest.mark.parametrize("before", [
    "aws_secret_access_key=", "SECRET_KEY = '", "private_key: ", "DB_PASS=", '"tokenValue": "',
    "settings['secret_key'] = '", "the passphrase is ", "Authorization: Bearer "])
def test_names_around_a_trigger_word_give_candidates(before):
    """The credentials are made up for the test."""
    value = "wJ4lrXUt/nFEMI+K7MD"
    assert secrets.find_secrets(f"{before}{value}' x")[1] == [Span(len(before), 3, len(before + value))]


def test_a_password_is_covered_to_its_end():
    """The credentials are made up for the test."""
    base, more = secrets.find_secrets("password=x7Gk99!pQz2Lm ok")
    assert (base, more) == ([Span(0, 0, 15)], [Span(9, 3, 22)])
    assert secrets.find_secrets("(password=x7Gk99pQz2Lm)")[1] == []
    assert secrets.find_secrets("password=Summer2024!")[1] == []


@pytest.mark.parametrize("before", [
    "Passwort: ", "Das Kennwort lautet ", "Mot de passe : ", "La contraseña es ", "CONTRASEÑA=",
    "API-Schlüssel = ", "clé : ", "clave: "])
def test_names_in_other_languages_give_candidates(before):
    """The credential is made up for the test."""
    assert secrets.find_secrets(f"{before}x7Gk9!pQz2Lm.")[1] == [Span(len(before), 3, len(before) + 13)]
    for easy in ("Sommer2024", "Frühling2024!", "contraseña1", "Été2023"):
        assert secrets.find_secrets(f"{before}{easy}")[1] == []


def brute_guess_bits(value):
    """The cheapest of all ways to cut a value into segments."""
    steps = secrets._steps(value)

    def ways(end):
        if end == 0:
            yield 0.0
            return
        yield from (w + secrets._char_bits(value[end - 1]) for w in ways(end - 1))
        for start, bits in steps[end]:
            yield from (w + bits + 1 for w in ways(start))
    return min(ways(len(value)))


@settings(max_examples=200, deadline=None)
@given(value=st.text(alphabet="pas1wordqe!", max_size=12))
def test_guess_cost_is_the_least_of_all_segmentations(value):
    assert secrets.guess_bits(value) == pytest.approx(brute_guess_bits(value))


def test_harmless_values_of_named_keys_are_left():
    for text in ("primary_key = customer_id", "Key: Wednesday", "the token is optional", "monkey: bananas",
                 'SECRET_KEY = os.environ["SECRET_KEY"]', "the password was shared", "DB_PASS=changeme"):
        assert secrets.find_secrets(text)[1] == []
    assert secrets.find_secrets("key" * 50_000 + "pass" * 50_000)[1] == []


def test_guess_cost_adds_only_hard_values(spark):
    docs = spark.createDataFrame(
        [(1, "the pwd is x7Gk9!pQz2Lm ok", 1), (2, "the pwd is password123 ok", 1),
         (3, "token = x7Gk9pQz2Lm1", 1), (None, None, None)], "doc_id long, text string, spans int")
    got = {r.doc_id: r.spans for r in secrets.secrets(docs).collect()}
    assert got == {1: "guess:11:23", 2: "", 3: "assign:0:20", None: ""}
    assert secrets.secrets(docs.where("false")).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=x>Home</a></li></ul></nav><div class="cookie-notice">We use
cookies</div><aside>Other news of the day</aside><article><header><h1>Head &amp; line</h1></header>
<p>One <b>bold</b>
 word<br>next&nbsp;line<p>Short.<form><p>Your mail</p></form><p>Last &lt;p&gt; &#233;&am</article>
<div id="comments"><p>I disagree with all of this</p></div><footer>&copy; me</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == "Head & line\nOne bold word\nnext line\nShort.\nLast <p> é&am"
    assert main_text.main_text("<p>only <i>this") == "only this"
    assert main_text.main_text("plain words") == "plain words"
    assert main_text.main_text("<nav><p>menu</nav>") == main_text.main_text("") == ""
    stray = "<p>Hi</p><div class=ad>x</div><div>" + "<p>many words of text</p>" * 9 + "</div>"
    assert main_text.main_text(stray) == "\n".join(["many words of text"] * 9)


def test_an_article_is_kept_whole_around_removed_elements():
    """The page is made up for the test."""
    long = "Many words of a long report follow here, one after the other. " * 8
    body = "".join(f"<p>{long}</p>" for _ in range(20))
    inner = (f"<h1>Headline</h1><div class=share>Share this</div>{body}<script>ad()</script>"
             "<p>One <span class=ad>Buy!</span> more.</p><form>Your mail</form><p>The end.</p>")
    want = "\n".join(["Headline", *[long.strip()] * 20, "One more.", "The end."])
    assert main_text.main_text(f"<nav>Menu</nav><article>{inner}</article>") == want
    assert main_text.main_text(f"<nav>Menu</nav><div>{inner}</div>") == want


@pytest.mark.parametrize("page", [
    '<div class="has-sidebar"><article>{}</article><div class="sidebar">Other news</div></div>',
    '<div class="layout sidebar-right"><nav>Menu</nav><main>{}</main></div>',
    '<form action="/"><div class="elementor-widget">{}</div><footer>Imprint</footer></form>',
    '<article>{}</article><div id="comments">' + "<p>I disagree with all of this.</p>" * 60 + "</div>"])
def test_names_of_the_layout_hide_no_article(page):
    """The pages are made up for the test."""
    text = ["Headline", *["Some words of a report that has a few lines. " * 3] * 4]
    assert main_text.main_text(page.format("".join(f"<p>{x}</p>" for x in text))) == "\n".join(
        x.strip() for x in text)


def test_blocks_of_a_page_builder_are_text():
    """The page is made up for the test."""
    text = [f"Part {k} of a report that has a few lines of text, as many have." for k in range(5)]
    page = "".join(f'<div class="elementor-widget"><p>{x}</p></div>' for x in text)
    assert main_text.main_text(f"<nav>Menu</nav>{page}<footer>Imprint</footer>") == "\n".join(text)


@pytest.mark.parametrize("blocks", [
    "<h1>Headline</h1>{0}<ul><li>One<li>Two things<li>Three</ul>{1}{2}",
    "{0}{1}<table><tr><th>Year<th>Sum<tr><td>2020<td>7</table>{2}",
    "{0}{1}<figure><img src=x><figcaption>A view</figcaption></figure><p>The end.</p>",
    "<h2>What</h2>{0}{1}{2}<p>We need:</p><ol><li>flour<li>two eggs</ol>",
    "{0}<dl>" + "<dt>Term<dd>What it means" * 12 + "</dl><blockquote>Well said</blockquote>"])
@pytest.mark.parametrize("around", ["<div>{}</div>", "<div><div class=x>{}</div></div>",
                                    "<form><section>{}</section></form>"])
def test_lists_tables_and_captions_stay_in_the_text(blocks, around):
    """The pages are made up for the test."""
    text = [f"<p>{'Some words of a report that has a few lines. ' * k}</p>" for k in (5, 3, 4)]
    inner = blocks.format(*text)
    want = [re.sub(r"\s+", " ", x).strip() for x in re.sub("<[^>]*>", "\n", inner).split("\n")]
    page = f"<nav><ul><li><a href=x>Home</a></ul></nav>{around.format(inner)}<footer>Us</footer>"
    assert main_text.main_text(page) == "\n".join(x for x in want if x)


def test_lists_of_links_beside_the_text_are_left_out():
    """The page is made up for the test."""
    text = ["Some words of a report that has a few lines. " * 5] * 3
    links = "".join(f"<li><a href=x>{x} and what else happened</a></li>" for x in "ABCDE")
    page = f"<div>{''.join(f'<p>{x}</p>' for x in text)}<ul>{links}</ul></div>"
    assert main_text.main_text(page) == "\n".join(x.strip() for x in text)


def test_very_long_pages_and_empty_tables(spark):
    """The page is made up for the test."""
    text = [f"Part {k} of a report that has a few lines of text." for k in range(20_000)]
    page = f"<nav>Menu</nav><div>{''.join(f'<p>{x}</p>' for x in text)}</div>"
    assert main_text.main_text(page) == "\n".join(text)
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert main_text.main_texts(pages.where("false")).count() == 0


def test_furniture_without_names_is_told_by_its_length():
    """The page is made up for the test."""
    text = ["Headline", *["Some words of a report that has a few lines. " * 5] * 4, "The end."]
    menu = "".join(f"<div>{x}</div>" for x in ("Home", "News", "About us", "Contact"))
    links = "".join(f"<p><a href=x>{x} and all that has happened there</a></p>" for x in "ABCDEF")
    page = (f"<body><div><p>We use cookies. Read more about them.</p></div><div>{menu}</div>"
            f"<div>{''.join(f'<p>{x}</p>' for x in text)}</div><div>{links}</div>"
            "<div><div>Bob</div><div>2 days ago</div><p>I disagree.</p></div>")
    assert main_text.main_text(page) == "\n".join(x.strip() for x in text)


def test_main_text_of_the_table_is_the_article(spark, sf_small):
    pages = load(spark, sf_small, "pages")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_texts(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*?)</article>", page.html, re.DOTALL)[1]
        blocks = [re.sub(r"\s+", " ", re.sub("<.*?>", "", b)).strip()
                  for b in re.split("</?(?:h1|p|br)>", article)]
        want = "\n".join(b for b in blocks if b).replace("&quot;", '"').replace("&amp;", "&")
        assert got[page.page_id] == (want, len(want))


def test_null_pages(spark):
    pages = spark.createDataFrame([(None, None, None, 1)],
                                  "page_id long, url string, html string, text int")
    assert main_text.main_texts(pages).collect() == [(None, None, "", 0)]
