"""Operators on texts against brute-force versions, on small made-up tables.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm.language import fit_dictionaries, identify_languages
from tripmart.llm.near_duplicates import _meeting_points, near_duplicates
from tripmart.llm.packing import hilbert_key, pack_documents
from tripmart.llm.personal_data import _automaton, luhn, personal_spans
from tripmart.llm.pieces import Pieces, Together, Varied, _skips, decode_ids, encode_texts
from tripmart.llm.quality import fit_grades, grade_documents
from tripmart.llm.secrets import RULES, find_secrets, masked, trigram_query

SCHEMA = "doc_id long, text string, spans string, ids string, n_chars long"


def frame(spark, texts):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "x", "y", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(900)]
    base = rng.choices(words, k=120)
    # A group of near copies with 0 to 25 % of its words replaced, some of them chained.
    near = [" ".join(w if rng.random() > i / 400 else rng.choice(words) for w in base) for i in range(100)]
    return [
        None, "", " \n ", "one two", "one two", "One TWO", "É à ﬁ 日本 it's 'tis", "x" * 9000, "a b c d " * 3000,
        *near, near[0], near[0], *(" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)),
    ]


def exact_groups(texts, width):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark, texts):
    got = near_duplicates(frame(spark, texts), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == exact_groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_dissimilar_documents_of_a_large_group_do_not_meet(spark):
    """All share 10 shingles that their centre lacks, but only two share the 19 that it takes."""
    common, rows = list(range(10)), []
    for i in range(1, 301):
        own = range(100, 120) if i <= 2 else range(1000 * i, 1000 * i + 20)
        rows.append((0, 100, i, i, True, 100, 70, [*common, *own]))
    schema = "centre long, smallest long, doc_id long, label long, away boolean, n long, inside long, beyond array<long>"
    met = _meeting_points(spark.createDataFrame(rows, schema), 80).select("code", "x.doc_id").collect()
    assert {r.doc_id for r in met if r.code >= 100} == {1, 2}
    assert not [r for r in met if r.doc_id > 2]


def test_packed_pieces_hold_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(frame(spark, texts), path, 256).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p for _, p in sorted(pieces[i])) == np.array(want, "<u4").tobytes()
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts).bit_count() == 1


def test_hilbert_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(hilbert_key(points, 3))
    assert sorted(hilbert_key(points, 3)) == list(range(512))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_trigram_queries():
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    assert queries["access"] == [frozenset([frozenset(["aki", "kia"])])]
    assert queries["hex"] == []
    assert frozenset(["tok", "oke", "ken"]) in queries["assign"][0]


def test_secrets_equal_plain_search(spark):
    made_up = [
        None, "", "é password = 'hunter22' Token:abc tail", 'API_KEY:"abcdef" apikey=xx secret=12345678',
        "AKIA" + "A" * 16 + " AKIAB", "0123456789abcdef01234567 " * 3, "pass word secre t", "😀 secret: abcdefg",
        "ghp_" + "a1" * 18 + " -----BEGIN RSA PRIVATE KEY-----",
    ]
    rows = find_secrets(frame(spark, made_up)).collect()
    assert len(rows) == len(made_up)
    for r in rows:
        want = sorted(
            (m.start(), order, m.end(), rule.kind)
            for order, rule in enumerate(RULES)
            for m in re.finditer(rule.pattern, r.text or "")
            if len(m[rule.group]) >= rule.least
        )
        assert [tuple(s) for s in r.spans] == want
    hidden = {r.doc_id: r for r in masked(frame(spark, made_up)).collect()}
    assert hidden[7].text == "😀 <assign>" and hidden[7].n_chars == len(hidden[7].text)
    assert hidden[0].text is None and hidden[6].text == made_up[6]


def test_personal_data_equals_plain_patterns():
    rng, automaton = Random(4), _automaton()
    bits = ["a", "@", ".", "1", "25", "+", "-", " ", "b.c", "4111 1111 1111 1111", "(", ")", "é", "://", "\n", "iban ", "İ"]

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 30)))
        want = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m))
        assert [s for s in personal_spans(text, automaton) if s[1] < 4] == want


def test_account_cues_beside_a_dotted_capital_i():
    assert all(len(chr(c).lower()) == 1 for c in range(0x110000) if chr(c) != "İ")
    for cue in ("IBAN", "iban", "SSN", "Passport No"):
        text = f"İstanbul İ {cue}: 12345678 İ"
        assert (text.index("1"), 5, text.index("8") + 1) in personal_spans(text, _automaton())


def test_pieces_round_trip(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = [*texts, "  a  b\n\t", "a▁b", " <s> </s>"]
    plain = SentencePieceProcessor(model_file=path)
    exact = encode_texts(frame(spark, odd), path, dropout=0.0).collect()
    assert all(r.ids == plain.encode(r.text or "") for r in exact if "▁" not in (r.text or ""))
    varied = decode_ids(encode_texts(frame(spark, odd), path, dropout=0.3), path).collect()
    assert all(r.decoded == (r.text or "") for r in varied)
    assert {r.doc_id: r.ids for r in varied} != {r.doc_id: r.ids for r in exact}


def test_kept_segmentations_take_little_memory():
    varied = Varied(Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    rng = Random(9)
    spans = [" " + "".join(rng.choices("etaoinshrdlu", k=9)) for _ in range(5000)]
    tracemalloc.start()
    for span in spans:
        varied.ids(span.encode(), b"\1" + bytes(26))
    size, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(varied.known) > 4900 and size < 350 * len(varied.known)
    assert all(list(varied.ids(s.encode(), b"\1")) == varied.pieces.segment(s, b"\1")[1] for s in spans[:50])


def test_spans_segmented_together_are_as_if_alone():
    pieces = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    together, rng, calls = Together(pieces), Random(3), 0
    letters = ["e", "t", "a", "in", "ing", "er", "é", "ß", "▁", " ", "日", "𝄞", "\0", "\n", "9", "."]
    spans = ["".join(rng.choices(letters, k=rng.choice([1, 3, 8, 14, 60]))) for _ in range(3000)]
    data, ends = np.frombuffer("".join(spans).encode(), np.uint8), np.cumsum([len(s.encode()) for s in spans])
    starts = np.concatenate([[0], ends[:-1]])
    keys = np.array([rng.getrandbits(64) for _ in spans], np.uint64)
    alone, segment = [pieces.segment(s) for s in spans], pieces.segment
    skips = [_skips(keys[i : i + 1], np.array([3 * len(s.encode())]), 0.3)[0].tobytes() for i, s in enumerate(spans)]
    varied = [segment(s, k)[1] for s, k in zip(spans, skips, strict=True)]

    def counted(*given):
        nonlocal calls
        calls += 1
        return segment(*given)

    pieces.segment = counted
    ids, sizes = together.segment(data, starts, ends)
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == [[turns, *found] for turns, found in alone]
    ids, sizes = together.segment(data, starts, ends, keys, 0.3)
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == varied != [found for _, found in alone]
    assert calls <= 2 * sum(len(s.encode()) > 48 for s in spans)


def test_pieces_vary_at_every_place(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    words = frame(spark, ["information" + " information" * 1999] * 2)
    first, second = ("".join("/" * p.startswith("▁") + p + "|" for p in model.id_to_piece(r.ids)).split("/")[1:]
                     for r in encode_texts(words, path).orderBy("doc_id").collect())
    assert len(first) == len(second) == 2000 and first != second
    assert len(set(first)) > 20
    # The library's own dropout, which can't be repeated, leaves as many words whole.
    drawn = [len(model.encode("information", enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(2000)]
    assert abs(first.count("▁information|") - drawn.count(1)) < 0.07 * 2000
    assert encode_texts(words, path).exceptAll(encode_texts(words.repartition(2), path)).count() == 0


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    learned = fit_dictionaries(documents.where("crc32(cast(doc_id as string)) % 4 != 2"))
    rows = identify_languages(documents.where("crc32(cast(doc_id as string)) % 4 = 2"), learned).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.95
    unknown = identify_languages(frame(spark, [None, "", "12 !?"]), learned).collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in unknown} == {("und", 0.0, True)}
    assert zlib.crc32(b"2") % 4 == spark.range(1).selectExpr("crc32('2') % 4").first()[0]


def test_grades_follow_ratings(spark):
    rng, rows = Random(2), []
    for i in range(900):
        grade = rng.randrange(3)
        words = rng.choices("ab bc cd de ef fg gh".split(), k=30)
        if grade == 1:
            words[rng.randrange(30)] = "rude"
        rows.append((i, " ".join(w.upper() + "!!" if grade == 0 else w for w in words), grade))
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_grades(rated.where("doc_id % 3 != 0"))
    test = grade_documents(rated.where("doc_id % 3 = 0"), model).collect()
    assert Counter(round(r.expected_grade) == r.grade for r in test)[True] >= 0.9 * len(test)
    assert grade_documents(frame(spark, [None, ""]), model).count() == 2
    assert grade_documents(rated, fit_grades(rated.limit(0))).where("selected").count() == len(rows)


def test_long_texts_with_many_matches(spark):
    # Made-up secrets and numbers; ten times the text must not take a hundred times as long.
    word = "é token=abcdef12 "
    took = []
    for n in (2_000, 2_000, 20_000):
        start = time.perf_counter()
        row = masked(frame(spark, [word * n])).collect()[0]
        took.append(time.perf_counter() - start)
        assert row.text == "é <assign> " * n and row.n_chars == len(row.text)
    assert took[2] < 30 * took[1]
    automaton, took = _automaton(), []
    for n in (20_000, 200_000):
        start = time.perf_counter()
        assert personal_spans("7" * n, automaton) == []
        took.append(time.perf_counter() - start)
    assert took[1] < 30 * took[0]


def test_account_numbers_in_groups():
    # Made-up numbers: one of 34 characters in single groups, one that is too long, one of letters alone.
    for number, valid in ((" ".join("1" * 34), True), (" ".join("1" * 35), False), ("abcdefgh", False)):
        spans = [s for s in personal_spans(f"iban: {number} end", _automaton()) if s[1] == 5]
        assert spans == ([(6, 5, 6 + len(number))] if valid else [])


def test_numbers_are_no_letters(spark):
    learned = {"de": b"der die das und", "en": b"the and of"}
    rows = identify_languages(frame(spark, ["½", "² ①", "Ⅷ ٣ 12_3", "ª", "the"]), learned).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, False]


def test_dictionaries_use_all_parts_of_a_text(spark):
    rows = [(i, "a" * 5000 + "b" * 5000, "xx") for i in range(60)]
    learned = fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert 0.2 < learned["xx"].count(b"b") / len(learned["xx"]) < 0.8


def test_pipeline_stages_keep_clashing_columns(spark):
    names = ["score", "rejected", "lang_pred", "selected", "expected_grade", "top_chance", "rules", "found_id", "spans"]
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    documents = documents.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns, name
        rows = kept.collect()
        assert 0.3 * documents.count() < len(rows) and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
