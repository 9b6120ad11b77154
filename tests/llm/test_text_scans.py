"""Personal data, line quality and languages against plain readings of their rules."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from riskframe.llm.jobs import document_languages, document_personal_data, document_quality
from riskframe.llm.language import identify_languages, learn_filters
from riskframe.llm.line_quality import quality_report, remove_boilerplate
from riskframe.llm.personal_data import find, personal_data
from tests.llm.rows import documents, odd_texts, prose


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    return [(k, m.start(), m.end()) for k, (p, ok) in tests.items() for m in re.finditer(p, text or "") if ok(m[0])]


# Made-up numbers and addresses, most of them malformed on purpose.
TRICKY = [
    "a@b@c.example.com x@y.example..org .@-.- me@host", "a@b.example@c.example", "é.x@example.com, A%+b@EXAMPLE.com.",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.256.7 0001.2.3.4 1.2.3 1..2.3.4.5", "4111 1111 1111 1111 and 4111-1111-1111-1111-0",
    "4111111111111111", "1 4111111111111111", "4111  1111 1111 1111 4111111111111111.", "9 - 4111 1111 1111 1111",
    "+1 (243) 555-5526 +12 +1.2.3+4 555 666 777 ++49 30 1234567 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "+4-+5 (((6)))7 8 9 0 1 2 3 ",
    "٣٣.1.2.3.4 १२३ 1.2.3.4 +1 234 567 890"]


def test_pattern_kinds_match_their_patterns():
    for text in TRICKY + odd_texts():
        assert [s for s in find(text) if s[0] in ("email", "ip", "card", "phone")] == plain_spans(text), text


def test_cues():
    # Example account number from the standard's documentation, and a made-up login.
    text = "IBAN: GB82 WEST 1234 5698 7654 32 AND ftp://bob:pw1@files.example/x iban GB83 WEST 1234 5698 7654 32"
    assert [(k, text[a:b]) for k, a, b in find(text) if k in ("iban", "login")] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("login", "bob:pw1")]


def test_personal_data_tables(spark, medium_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    for r in document_personal_data(spark, medium_dir).collect():
        spans = plain_spans(texts.pop(r["doc_id"]))
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert Counter(k for k, *_ in spans) == Counter({k: r[f"n_{k}"] for k in ("email", "ip", "card", "phone")})
    assert not texts
    assert personal_data(documents(spark, odd_texts()).limit(0)).count() == 0


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_counts(spark, medium_dir):
    texts = odd_texts() + ["a b c a b c d", "x\n" * 3 + " x\n", "##\r\n##\r\n"]
    report = {r["doc_id"]: r for r in quality_report(documents(spark, texts)).collect()}
    assert {i: tuple(report[i])[2:7] for i in report} == {i: plain_counts(t) for i, t in enumerate(texts)}
    tables = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    for r in document_quality(spark, medium_dir).collect():
        n, _, _, _, repeated = expected = plain_counts(tables.pop(r["doc_id"]))
        assert tuple(r)[1:6] == expected
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (r["base_failed"] and r["kept"])
    assert not tables


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "We value your privacy, 2024 settings apply to all visitors of this page"
    own = [prose(i, 80).replace("\n", " ") for i in range(60)]
    pages = [f"{t}\n{notice.replace('2024', str(i))}" for i, t in enumerate(own)]
    emptied = [f"{notice}\n" * 9 + " ".join(f"w{i}n{j}" for j in range(20)) for i in range(3)]
    copied = ["\n".join(prose(500 + i, 30).replace("\n", " ") for i in range(5))] * 80
    df = documents(spark, pages + emptied + copied).drop("source").selectExpr("*", "'one' AS source")
    report = quality_report(df)
    rows = {r["doc_id"]: r for r in report.collect()}
    assert all(rows[i]["boilerplate"] == [1] and rows[i]["kept"] for i in range(60))
    assert not any(rows[60 + i]["kept"] for i in range(3))
    assert all(rows[63 + i]["kept"] and not rows[63 + i]["boilerplate"] for i in range(80))
    cleaned = {r["doc_id"]: r["text"] for r in remove_boilerplate(df, report).collect()}
    assert cleaned[0] == own[0] and len(cleaned) == 140


def test_documents_that_share_many_lines(spark):
    """Made-up licence of eight lines with one own line each, among many copies of another text."""
    licence = "\n".join(prose(900 + i, 10).replace("\n", " ") for i in range(8))
    own = [f"{licence}\n" + prose(2000 + i, 10).replace("\n", " ") for i in range(100)]
    df = documents(spark, own + [prose(1, 80)] * 12_000).drop("source").selectExpr("*", "'one' AS source")
    rows = {r["doc_id"]: r for r in quality_report(df).collect()}
    assert all(rows[i]["boilerplate"] == [*range(8)] and not rows[i]["kept"] for i in range(100))
    assert all(rows[100 + i]["kept"] for i in range(12_000))


def test_held_out_languages(spark, medium_dir):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, medium_dir).collect() if r["held_out"] and known[r["doc_id"]]]
    assert len(held) > 100
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)


def test_odd_languages(spark):
    # Made-up languages: each has letters of its own, and there are more than one mask holds.
    names = [f"l{i:02}" for i in range(70)]
    sample = [(i, prose(i, 60, [chr(0x4E00 + 40 * n + k) * 3 for k in range(30)]), name)
              for i, (n, name) in enumerate([*enumerate(names)] * 3)] + [(999, "none", None)]
    df = spark.createDataFrame(sample, "doc_id bigint, text string, lang string")
    filters = learn_filters(df)
    assert filters.languages == names
    found = {r["doc_id"]: r for r in identify_languages(df.withColumn("score", df.doc_id), filters).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in sample if lang)
    odd = {r["doc_id"]: r["lang_pred"] for r in identify_languages(documents(spark, odd_texts()), filters).collect()}
    assert [odd[i] for i in range(4)] == ["und"] * 4 and odd[4] in names
    none = learn_filters(df.limit(0))
    assert {r["lang_pred"] for r in identify_languages(df, none).collect()} == {"und"}


def test_secrets_and_identity_numbers_after_their_cues():
    """Made-up secrets, and prose that only talks about them."""
    key = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda"
    hits = {f'token = "{key}" ': ("secret", key), f"API_KEY={key}\n": ("secret", key), f"'apiKey': '{key}'": ("secret", key),
            f"Authorization: Bearer {key}.x-1": ("secret", f"{key}.x-1"), "Password: hunter2!x, next": ("secret", "hunter2!x"),
            "the passphrase is 7horses-run": ("secret", "7horses-run"), "SSN: 219-09-9999.": ("identity", "219-09-9999"),
            "Social Security number 219-09-9999": ("identity", "219-09-9999")}
    for text, (kind, value) in hits.items():
        assert [(k, text[a:b]) for k, a, b in find(text) if k in ("secret", "identity")] == [(kind, value)], text
    for text in ("the secret is patience and friendship", "password: required", "Your password is important", "a token of gratitude", "token = short1",
                 "ssn 000-12-3456", "ssn 219-09-99991", "219-09-9999", "passwords", "secret", "token = aaaaaaaaaaaaaaaaaaaaaaaaaaaa"):
        assert find(text) == [], text


def test_spans_count_code_points():
    assert find("ÄÖ😀 token: abcdefgh12345678")[-1] == ("secret", 11, 27)
