"""Quality rules, personal data and license notices against plain Python over rows made up for the tests."""

import hashlib
import re
import time

import pytest

from wxspark.llm import licenses, personal_data, queries, quality_rules

TEXTS = {
    1: None,
    2: "",
    3: " \t\n ",
    4: "one two three",
    5: "Mail a.b@c.de, x@y.z_x@d.ee! ip 1.2.3.4 and 300.1.1.1 and 10.0.0.256.1.2.3",
    6: "card 4111 1111 1111 1111 or 4111-1111-1111-1112 tel +1 (555) 010-9999 and +12 and 1 2 3 4 5",
    7: "é𝔘 before 4111111111111111 then +44 20 7946 0958.",
    8: "a b c d e f g h i a b c d e f g h i tail of the text which is long enough to count as more",
    9: "same line\nsame line\nother ### line\n \n \nsame line",
    10: "Released under the MIT License.\nmit license MIT LICENSE; Apache License, Version 2.0; the GNU General Public License, version 3",
    11: "word " * 5000,
    12: "9" * 6000 + " " + "1 " * 6000 + "x" * 6000 + "@",
    13: "ends with @ and a trailing+",
    14: "GENERAL public\tlicense-general public licenses Éapache license",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with the texts above, one row twice, under clashing extra columns."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "x", 5) for i, t in [*TEXTS.items(), (8, TEXTS[8])]]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int").write.parquet(f"{path}/documents.parquet")
    return path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated(ws):
    starts = {}
    for i in range(len(ws) - 7):
        starts.setdefault(tuple(ws[i : i + 8]), []).append(i)
    return len({i + k for at in starts.values() if len(at) > 1 for i in at for k in range(8)})


def test_quality_measurements(spark, folder):
    got = queries.rate_quality(spark, folder).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        text = TEXTS[row.doc_id] or ""
        ws = words(text)
        lines = [x for x in text.split("\n") if words(x)]
        assert row.n_words == len(ws)
        assert row.word_chars == sum(map(len, ws))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated(ws)
        assert row.base_failed == (len(ws) < 20 or 100 * repeated(ws) > 30 * len(ws))
        assert not (row.base_failed and row.kept)


def test_ablation_counts_what_only_one_rule_rejects(spark):
    rated = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 2), (5, 4)], "doc_id long, failures long")
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(rated, "base-1").collect()}
    assert got == {"too_few_words": (2, 1), "repeated_passages": (2, 1)}
    assert quality_rules.ablation(rated.limit(0), "base-1").count() == 2


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    def all_of(kind, pattern, good):
        return [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if good(m[0])]

    digits = lambda s: re.sub("[^0-9]", "", s)
    return [
        *all_of("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        *all_of("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        *all_of("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        *all_of("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]


def test_fixed_formats(spark, folder):
    got = queries.list_personal_data(spark, folder).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        want = plain_spans(TEXTS[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (row.doc_id, row.spans, want)
        assert row.n_email == sum(x.startswith("email") for x in want)


def test_context_patterns_find_unseen_identifiers(spark):
    # Made-up secrets: the passwords are seeds; their form teaches "token =", which finds the last value.
    rows = [(i, f"password={hashlib.md5(str(i).encode()).hexdigest()} end") for i in range(30)]
    rows += [(100 + i, f'the token = "{hashlib.sha1(str(i).encode()).hexdigest()}" end') for i in range(30)]
    rows += [(200, 'token = "Zz9-Yy8-Xx7"'), (201, "colour = blue42 and size = 10000000"), (202, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [(x.kind, x.s, x.e) for x in r.spans] for r in found.collect()}
    assert spans[0] == [("secret", 9, 41)]
    assert spans[100] == [("secret", 13, 53)]
    assert spans[200] == [("secret", 9, 20)]
    assert spans[201] == [] and spans[202] == []
    texts = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert texts[0] == "password=[SECRET] end" and texts[202] is None


def test_secrets_of_ordinary_documents_are_hidden(spark, sf001):
    secret = r'token = "([0-9a-f]{40})"'
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    want = {(r.doc_id, m.start(1), m.end(1)) for r in docs.collect() for m in re.finditer(secret, r.text or "")}
    found = personal_data.find_personal_data(docs)
    got = {(r.doc_id, x.s, x.e) for r in found.collect() for x in r.spans if x.kind == "secret"}
    assert want and want <= got
    assert personal_data.redact(found).where("text rlike '[0-9a-f]{40}'").isEmpty()


def test_any_value_after_a_word_for_secrets(spark):
    # Made-up credentials.
    rows = {
        "password = correcthorse, then": "password = [SECRET], then",
        'DB_PASSWORD: "Pa5!w@rd#1" end': 'DB_PASSWORD: "[SECRET]" end',
        "{'api-key': 'abcd-efgh'}": "{'api-key': '[SECRET]'}",
        "pwd=x!me@host.example9!": "pwd=[SECRET]",
        "colour = greenish, title: extraordinary": "colour = greenish, title: extraordinary",
        "Password: required for all users": "Password: required for all users",
        "Password: hunter22 for all users": "Password: [SECRET] for all users",
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.redact(personal_data.find_personal_data(docs)).collect()}
    assert got == dict(enumerate(rows.values()))


def test_known_secrets_teach_other_introducing_words(spark):
    # Made-up secrets: those after "password" teach the form of a value, that form teaches "badge".
    digest = [hashlib.md5(str(i).encode()).hexdigest() for i in range(60)]
    rows = [(i, f"{'password' if i < 30 else 'badge'} = {x} end") for i, x in enumerate(digest)] + [(60, "badge = Zz9-Yy8-Xx7 end")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.text for r in personal_data.redact(found).collect()} == {"password = [SECRET] end", "badge = [SECRET] end"}


def test_documents_teach_words_that_no_seed_names(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    # A made-up value of a form that is no seed, after a word that only the documents' secrets introduce.
    more = spark.createDataFrame([(-1, "so token = Qx7-aa91-Zt end")], "doc_id long, text string")
    assert [r.spans for r in personal_data.find_personal_data(more).collect()] == [[]]
    found = personal_data.find_personal_data(docs.unionByName(more)).where("doc_id = -1").first()
    assert [tuple(x) for x in found.spans] == [("secret", 11, 22)]


def test_a_text_of_very_many_numbers(spark):
    rows = [(1, "1.2.3.4 +4412345678 7 " * 100_000)]
    started = time.monotonic()
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert time.monotonic() - started < 60
    assert len(found.spans) == 200_000
    assert tuple(found.spans[99_999]) == ("ip", 22 * 99_999, 22 * 99_999 + 7)


def test_redaction_of_touching_and_overlapping_spans(spark):
    rows = [(1, "+1 1.2.3.40 é a@b.cd", "x"), (2, "plain", "y")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.text for r in personal_data.redact(found).collect()} == {"+1 [IP] é [EMAIL]", "plain"}


def plain_places(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(ws), sorted(
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(ws))
        if ws[i : i + len(phrase.split())] == phrase.split()
    )


def test_license_phrases(spark, folder):
    for row in queries.list_licenses(spark, folder).collect():
        n, places = plain_places(TEXTS[row.doc_id] or "")
        assert (row.n_words, row.n_base) == (n, len(places)), row.doc_id
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_specific_notice_suppresses_those_inside_it(spark):
    docs = spark.createDataFrame([(1, "Licensed under the Apache License, Version 2.0."), (2, "Redistribution is fun")], "doc_id long, text string")
    got = {r.doc_id: [x.label for x in r.notices] for r in licenses.scan_licenses(docs).collect()}
    assert got[2] == []
    assert "apache-2.0" in got[1] and got[1].count("apache") <= 1


def notice_for(pattern):
    """The shortest words that a rule's pattern stands for, in the tag where it needs one."""
    words, tag, _ = pattern.partition("(?<= spdx")
    while "(?:" in words:
        words = re.sub(r"\(\?:[^()]*\)\?", "", words)
        words = re.sub(r"\(\?:([^()|]*)[^()]*\)(?!\?)", r"\1", words)
    words = re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", words))
    return ("SPDX-License-Identifier: " if tag else "This license: ") + words + "."


def test_every_rule_finds_its_notice(spark):
    rules = licenses.signature_rules()
    docs = spark.createDataFrame([(i, notice_for(p)) for i, (_, _, p, _) in enumerate(rules)], "doc_id long, text string")
    got = {r.doc_id: {x.label for x in r.notices} for r in licenses.scan_licenses(docs).collect()}
    assert [(r[0], notice_for(r[2]), got[i]) for i, r in enumerate(rules) if r[0] not in got[i]] == []


def test_short_names_and_tags(spark):
    rows = {
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
        "CC-BY-NC-SA": {"cc-by-nc-sa"},
        "GPLv3": {"gpl-3"},
        "under LGPLv2.1 or later": {"lgpl-2.1"},
        "SPDX-License-Identifier: Apache-2.0 OR MIT": {"apache-2.0", "mit"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "license = 'MIT'": {"mit"},
        "Licensed under the terms of the Foo Bar license.": {"unknown-license"},
        "The Apache helicopter landed": set(),
        "send it cc by mail": set(),
        "MPL is a coding group": set(),
        "Creative Commons Attribution": {"cc-by"},
        "This is under the MPL license": {"mpl"},
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: {x.label for x in r.notices} for r in licenses.scan_licenses(docs).collect()}
    assert got == dict(enumerate(rows.values()))


def test_rules_are_distinct():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and len({(label, pattern) for label, _, pattern, _ in rules}) == len(rules)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.ledger(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
