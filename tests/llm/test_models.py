"""Fitted operators on texts that the tests make up: held-out accuracy of the
quality classifier and recall of reworded benchmark items."""

import random

from tripyard.llm import decontamination, quality_classifier

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("aeioulmnrst", k=RNG.randint(3, 8))) for _ in range(3000)]


def sentence(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def test_classifier_tells_held_out_texts_apart(spark):
    rows = [(i, sentence(60) if i % 3 else " | ".join(sentence(60).upper().split()), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None), (9999, "", 1)], "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs, docs.where(~quality_classifier.is_held_out()).select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs.where(quality_classifier.is_held_out() | docs.text.isNull()), model).collect()}
    truth = {i: label for i, _, label in rows}
    right = [(score >= 0.5) == truth[i] for i, score in scores.items() if i in truth]
    assert len(right) > 50 and sum(right) / len(right) > 0.95
    assert all(0 <= score <= 1 for score in scores.values())


def test_classifier_learns_from_long_texts(spark):
    halves = VOCABULARY[::2], VOCABULARY[1::2]
    rows = [(i, " ".join(RNG.choices(halves[i % 2], k=1000)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs, docs.where(~quality_classifier.is_held_out()).select("doc_id", "quality"))
    scores = quality_classifier.score(docs.where(quality_classifier.is_held_out()), model).collect()
    assert len(scores) > 30 and all((r.score >= 0.5) == r.doc_id % 2 for r in scores)


def test_full_dictionary_holds_a_piece_of_every_text(spark, monkeypatch):
    # 100 texts of two fifths of 500 rows need about 25,000 bytes for one piece each.
    monkeypatch.setattr(quality_classifier, "DICTIONARY_BYTES", 32_000)
    rows = [(i, f"<{i}> " * (300 + i), i % 2) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs, docs)
    held = [{i for i, _, label in rows if label == side and f"<{i}>".encode() in examples} for side, examples in enumerate((model.bad, model.good))]
    assert all(len(ids) > 70 and max(ids) > 480 for ids in held)


def test_copied_and_reworded_items_are_found(spark):
    items = [(i, sentence(30)) for i in range(40)]
    reworded = items[3][1].split()
    for place in (2, 9, 14, 20):
        reworded[place] = "other"
    rows = [(i, sentence(200), 1) for i in range(300)]
    rows[5] = (5, f"{sentence(90)} {items[7][1].title()} {sentence(40)}", 1)
    rows[6] = (6, f"{sentence(33)} {' '.join(reworded)} {sentence(70)}", 1)
    rows += [(400, None, 1), (401, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, share int")
    benchmark = spark.createDataFrame([*items, (90, None), (91, " "), items[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(5, 7), (6, 3)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(rows) - 2
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_large_benchmark_is_found_as_by_reading_every_passage(spark):
    items = [(i, sentence(RNG.randint(12, 50))) for i in range(3000)]
    rows, copied = [], set()
    for doc in range(200):
        item, text = items[doc * 15]
        words = text.split()
        for place in range(0, len(words) - 5, 4 if doc % 2 else len(words)):
            words[place] = "other"
        if doc % 2 == 0:
            words = text.split()
            copied.add((doc, item))
        rows.append((doc, f"{sentence(RNG.randint(0, 90))} {' '.join(words)} {sentence(40)}"))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}

    def common(a, b):
        line = [0] * (len(b) + 1)
        for x in a:
            before = 0
            for j, y in enumerate(b):
                before, line[j + 1] = line[j + 1], before + 1 if x == y else max(line[j + 1], line[j])
        return line[-1]

    # An item that shares few words with a text cannot share a long subsequence with it.
    expected = set()
    for doc, text in rows:
        words = text.split()
        for item, question in items:
            asked = question.split()
            if len(set(asked) & set(words)) >= 0.5 * len(set(asked)) and common(asked, words) >= 0.7 * len(asked):
                expected.add((doc, item))
    assert copied <= found and copied <= expected
    assert len(expected) > 190 and len(expected & found) >= 0.95 * len(expected)


def test_short_items_count_only_as_whole_texts(spark):
    docs = spark.createDataFrame([(1, "then he said so"), (2, " He "), (3, "he said"), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "he"), (2, "He said"), (3, "")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(2, 1, 1.0), (3, 2, 1.0)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {1, 4, 5}
