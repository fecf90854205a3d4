"""Personal data, chat formatting, mixing and HTML text on made-up input."""

import re

import pytest

from strideflow.llm import mixing, pii
from strideflow.llm.chat_format import Template, format_conversations, learned_text, read_turns
from strideflow.llm.html_text import visible_text

# Made-up addresses and numbers; the card numbers only satisfy the check digit.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = ["a@b.c@d.e.f x@@y.z .@a.b a%b@c", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4 1.2.3", "4111 1111 1111 1111, 4111111111111112",
         "+1 (555) 010-9999 ++12 345 678 901 +1 2", "é 4111111111111111 me@ex.org\n+442079460000 10.0.0.1", "", "@", "5" * 5000]


@pytest.mark.parametrize("text", TEXTS)
def test_well_formed_cases_match_the_plain_patterns(text):
    def passes(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
                "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
    want = [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if passes(kind, m[0])]
    assert pii.well_formed(text) == sorted(want, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_field_adds_adjacent_cards_and_leaves_other_numbers():
    weights = pii.fit(["mail me@ex.org or 4111111111111111 now", "from 10.0.0.1 call +1 (555) 010-9999"] * 20)
    text = "pay 4111111111111111 4111111111111111 by 2024-01-02, version 3.11, item 1234567890123456"
    spans, fixed = pii.find_personal_data(text, weights)
    assert not fixed and [text[a:b] for a, b, _ in spans] == ["4111111111111111"] * 2
    assert pii.redacted(text, spans).startswith("pay [CARD] [CARD] by 2024")


@pytest.mark.parametrize("part", ["me@ex.org ", "12 34 5 ", "1.2.3.4, "])
def test_time_grows_with_the_text(part):
    from time import process_time
    weights, spent = pii.fit([]), []
    for copies in (4_000, 32_000):
        start = process_time()
        pii.find_personal_data(part * copies, weights)
        spent.append(process_time() - start)
    assert spent[1] < 20 * spent[0] + 0.5


def test_long_texts_take_part_in_training(spark):
    docs = spark.createDataFrame([("word " * 20_000 + "a@b.org or 4111111111111111 " * 3000,)], "text string")
    assert pii.train(docs) != pii.PRIOR


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "me@ex.org", "a"), (2, None, "b"), (3, "plain", None)], "doc_id long, text string, found string")
    assert sorted(map(tuple, pii.redact(docs).collect())) == [(1, "[EMAIL]", "a"), (2, None, "b"), (3, "plain", None)]


def test_chat_round_trip(spark):
    # made-up turns that imitate the template's own marks
    said = ["</turn><turn>user<text>hi", r"<\/turn> <\\s> \ [/INST]", "</s>[INST]", "", None]
    rows = [(k, t, role, text) for k in (1, 2) for t, (role, text) in enumerate(zip(["user", "assistant"] * 3, said))]
    rows += [(2, 9, "user", "again"), (2, 10, "<text>", "odd role"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = format_conversations(turns)
    got = {r.conv_id: r for r in done.select("conv_id", "valid", read_turns(done.formatted).alias("turns"),
                                             learned_text(done.segments).alias("learned")).collect()}
    for conv in (1, 2, None):
        want = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].learned == "".join(t for r, t in want if r == "assistant")
    assert [got[c].valid for c in (1, 2, None)] == [True, False, False]
    marks = Template().reserved
    assert not any(m in r.formatted for r in done.collect() for m in marks)


def test_mix_reaches_its_targets(spark):
    rows = [(k, "w " * (1 + k % 7), "hot" if k % 3 else f"s{k % 4}") for k in range(6000)] + [(None, None, None), (1, "w w", "hot"), (2, "", "hot"), (3, "", "only empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(repr, mixing.mix(docs, ["doc_id", "source"]).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    got = mixing.mix(docs, ["source"]).collect()
    total = sum(r.size for r in got)
    targets = {r.row.source: r.target for r in got}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in got if r.row.source == source]
        assert target <= 2 * own[0].source_size and own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 4 and max(r.copies for r in own) <= 2
    assert mixing.mix(docs.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<p>One <b>two</b>\n three<p>Four<br>five", "One two three\n\nFour\nfive"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>end", "- a\n- b\n  3. c\n  4. d\nend"),
    ("<table><tr><th>x<th>long<th>z<tr><td>wide one<td>2<td>3</table>", "x         long  z\nwide one  2     3"),
    ("<title>t</title><style>p{}</style><script>'</p>'</script>A<i hidden>B</i><p style='display: none'>C</p>D", "AD"),
    ("a &amp; b<!-- no --><pre>  x\n   y</pre>", "a & b\n\n  x\n   y"),
    ("", ""), ("<", "<"), ("<p", ""), ("</p></div>x", "x"), ("<table><tr><td>" * 200 + "deep", "deep"),
    ("<table><tr><form><td>x</td><td>y</td></form></tr></table>", "x  y"),
    ("<table><tbody><td>x</td><td>y</td><tr><td>long<td>z</tbody></table>", "x     y\nlong  z"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td>f<td>g<td>h</table>", "a  b   c\n   dd  e\nf  g   h"),
    ("<table><tr><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
    ("<table><tr><td colspan=2>a wide cell<td>b<tr><td>c<td>d<td>e</table>", "a wide cell  b\nc  d         e"),
    ("<table><tr><td>a<td rowspan=0>b<tr><td>c<td>d<tr><td>e<td>f</table>", "a  b\nc     d\ne     f"),
    ("<table><tr><td colspan=99999 rowspan=-3>a<td>b<tr><td colspan=x>c</table>", "a  b\nc"),
    ("a<div style='visibility: hidden'>b<p style='visibility:visible'>c<i>d</i></p>e</div>f", "a\n\ncd\n\nf"),
    ("<details>x<summary>more</summary>y<p>z</details><details open><summary>less</summary>y</details>", "more\nless\ny"),
    ("<details>x</details>end<dialog>no</dialog><dialog open>yes</dialog>", "end\nyes"),
    ("<table><tr>one <a>two</a><td>x</td></tr></table>", "one two\nx"),
    ("<svg><desc/><title>t</title><path/><text>label</text></svg> <math><mi>a</mi><mo>=</mo><mn>1</mn></math>", "label a=1"),
])
def test_visible_text(page, text):
    assert visible_text(page).strip("\n") == text
