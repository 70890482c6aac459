"""Operators on documents, compared with plain Python on small odd tables.

All texts are made up for the tests, credentials and personal data included.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from tripyard.llm import near_duplicates, packing, personal_data, quality_rules, repeated_passages, secret_scan, sharding, token_counts
from tripyard.llm.encoders import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd characters, null and empty texts."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 160))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    for i in range(0, 40, 4):
        changed = texts[i].split(" ")
        if len(changed) > 30:
            changed[rng.randrange(len(changed))] = "Changed"
        texts += [texts[i], " ".join(changed), f"{texts[i + 1]}\n{passage}  \t{texts[i + 2]}"]
    texts += [None, "", " ", "one", "One two", "x\x1cy z", "spam " * 300, "a\nb c\na\nb c\n", " ".join(rng.choices(vocabulary, k=30_000))]
    return [(i, text, f"host{i % 3}" if i % 7 else None, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_duplicate_groups_match_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets[doc_id] = {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.duplicate_groups(docs, near_duplicates.Similarity(words=3, percent=85)).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i], group[i] == i) for i in sorted(sets)]
    assert len(set(group.values())) < len(group) - 10


def test_repeated_passages_match_window_search(docs, rows):
    seen, expected = {}, []
    for doc_id, text, *_ in rows:
        own = words(text)
        gone = [False] * len(own)
        for i in range(len(own) - 49):
            if seen.setdefault(tuple(own[i : i + 50]), doc_id) < doc_id:
                gone[i : i + 50] = [True] * 50
        expected.append((doc_id, len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g)))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted(map(tuple, found)) == expected
    assert any(removed for _, _, removed, _ in expected)


def test_measures_match_counting(docs, rows):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for doc_id, text, *_ in rows:
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_minor_faults_stay_only_on_trusted_hosts(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    symbols, short = clean + " #" * 20, "too short"
    # Each host's texts: clean ones, ones with many symbols, short ones.
    hosts = {"good": (97, 2, 1), "usual": (80, 10, 10), "poor": (70, 15, 15), "tiny": (1, 1, 0), None: (40, 5, 5)}
    rows = [(kind, text, host) for host, times in hosts.items() for kind, text, n in zip(("clean", "symbols", "short"), (clean, symbols, short), times, strict=True) for _ in range(n)]
    kept = quality_rules.judge(spark.createDataFrame(rows, "kind string, text string, source string")).where("kept").collect()
    expected = {("clean", host): times[0] for host, times in hosts.items()} | {("symbols", "good"): 2}
    assert Counter((r.kind, r.source) for r in kept) == expected


def test_personal_data_spans_and_masks(spark):
    text = "é mail a.b@c.example, +1 (269) 555-3296, card 4111 1111 1111 1111, iban DE89370400440532013000, 10.0.0.256 and 10.0.0.255"
    kinds = [text[start:end] for _, start, end, _ in personal_data.spans_in(text)]
    assert kinds == ["a.b@c.example", "+1 (269) 555-3296", "4111 1111 1111 1111", "DE89370400440532013000", "10.0.0.255"]
    docs = spark.createDataFrame([(1, text, "kept"), (2, None, None), (3, "", "x")], "doc_id long, text string, spans string")
    masked = {r.doc_id: (r.text, r.spans) for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1][0].startswith("é mail <EMAIL>, <PHONE>, card <CARD>, iban <IBAN>, 10.0.0.256") and masked[1][1] == "kept"
    assert masked[2] == (None, None) and masked[3] == ("", "x")
    assert [r.spans for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()][1:] == [[], []]


def test_secret_scan_reads_each_content_once(spark, scratch):
    first = spark.createDataFrame([("a", 'é token = "abcdef12"'), ("b", 'é token = "abcdef12"'), ("c", None), ("d", "token=ab")], "path string, text string")
    ledger = os.path.join(scratch, "ledger")
    secret_scan.scan_new_versions(first, ledger)
    second = first.union(spark.createDataFrame([("e", "AKIA" + "A" * 16)], first.schema))
    secret_scan.scan_new_versions(second, ledger)
    assert spark.read.parquet(f"{ledger}/scanned").count() == 3
    spans = {r.path: [tuple(s) for s in r.spans] for r in secret_scan.secrets_by_version(second, ledger).collect()}
    assert spans == {"a": [("assign", 2, 19)], "b": [("assign", 2, 19)], "c": [], "d": [], "e": [("access", 0, 20)]}


def test_token_counts_match_the_library(docs, rows):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in token_counts.prefix_token_counts(docs, path).collect()}
    for doc_id, text, *_ in rows:
        counts = found[doc_id].prefix_tokens
        assert (counts[-1] if counts else 0) == len(model.encode(text or ""))
    pieces = rows[1][1].split(" ")
    assert found[1].prefix_tokens[4] == len(model.encode(" ".join(pieces[:5])))


def test_packing_is_gapless_and_whole(docs, rows, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 10)
    packed = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=512).collect()
    sequences, pieces = {}, {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert len(pieces) == len(rows) and all(length == 512 for own in pieces.values() for piece, _, length in own if piece)
    assert len(sequences) <= 1.1 * sum(row.length for row in packed) / 512 + 1


def test_shards_are_equal_and_growth_moves_little(spark):
    docs = spark.range(5003).selectExpr("id as doc_id", "if(id % 5 = 0, null, 'é') as text")
    before = {r.doc_id: r for r in sharding.assign_shards(docs, 8).collect()}
    sizes = Counter(r.shard for r in before.values())
    assert len(before) == 5003 and max(sizes.values()) - min(sizes.values()) == 1
    assert all(sorted(r.slot for r in before.values() if r.shard == s) == list(range(n)) for s, n in sizes.items())
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 9).collect()}
    assert sum(after[i] not in (8, before[i].shard) for i in before) < 0.1 * len(before)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    results = [
        near_duplicates.duplicate_groups(empty),
        repeated_passages.remove_repeated_passages(empty),
        quality_rules.judge(empty),
        packing.pack_documents(empty, tokenizer_path("byte_bpe_50k.json")),
        sharding.assign_shards(empty),
    ]
    assert [result.count() for result in results] == [0] * len(results)
