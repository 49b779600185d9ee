"""Neighbours, mixing, near duplicates, leaks, personal data and the pipeline on small tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trivet.llm import components, leaks, mixing, near_duplicates, neighbours, personal_data
from trivet.llm.shipping import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def documents(spark, texts, first=0):
    rows = [(first + i, t, "here", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, root long")


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 9)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12)).astype(np.float32)
    x[7] = x[8] = x[20]  # ties
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 12), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), rows[20]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    got = {}
    for r in neighbours.nearest(table, table.where("id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    exact = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    assert got == {q: [int(i) for i in np.lexsort((np.arange(300), -exact[q]))[:5]] for q in range(0, 300, 20)}
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_budgets_are_met_exactly_where_sizes_allow():
    rng = np.random.default_rng(5)
    for _ in range(40):
        sizes = np.unique(rng.integers(1, 400, 30))
        counts = rng.integers(1, 9, len(sizes))
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert 0 <= budget - (taken * sizes).sum() <= sizes.min()
    assert mixing.fit_budget(np.array([5, 9]), np.array([1, 1]), 8).tolist() == [1, 0]


def test_sources_share_all_words_by_weight(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 60)) for i in range(3000)] + [(1, "a", 5)] * 3 + [(5000, "tiny", 10)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 3 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - mixed["size"].sum()) < 1e-6 and by.loc["tiny", "target"] == 30
    assert ((by.target - by.taken).abs() <= 10).all()


def jaccard_classes(texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [{j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
    return [(i, label[i], len(links[i])) for i in range(len(texts))]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 16)  # a group then needs several tiles
    monkeypatch.setattr(near_duplicates, "BUCKET", 20)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    base, texts = text(150), [None, "", " ", "one two", "One two", "one two three"]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(150)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(text(40)) for _ in range(40)] + [texts[6]] * 3 + [" ".join(base[:60] + text(90)) for _ in range(10)]
    got = near_duplicates.near_duplicates(documents(spark, texts))
    assert sorted(map(tuple, got.collect())) == jaccard_classes(texts)
    kept = near_duplicates.one_of_each(documents(spark, texts))
    assert kept.count() == len({c for _, c, _ in jaccard_classes(texts)}) and kept.columns == ["doc_id", "text", "source", "root"]


def test_variants_of_a_large_group_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 20)
    texts = []
    for group in (554, 1255, 1896):  # 30 texts that differ in the last word, and one at similarity 0.81 to all of them
        base = [f"g{group}w{i}" for i in range(100)]
        texts += [" ".join([*base, f"end{i}"]) for i in range(30)]
        texts.append(" ".join([*base[:40], *(f"new{i}" for i in range(5)), *base[45:], "end"]))
    got = near_duplicates.near_duplicates(documents(spark, texts))
    assert sorted(map(tuple, got.collect())) == [(i, i - i % 31, 30) for i in range(len(texts))]


def test_components_of_a_long_path(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    edges = [*zip(order, order[1:], strict=False), (100, 101), (7, 7)]
    got = dict(map(tuple, components.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 60)} | {101: 100}


def test_leaks_with_other_values_are_found(spark):
    benchmark = spark.createDataFrame(
        [(1, "If Tom has 12 apples and gives Anna 5 apples to eat, how many apples does he have left?"), (2, None), (3, "too short")],
        "item_id long, text string",
    )
    texts = [
        "so: if TOM has 12 apples, and gives Anna 5 apples to eat, how many apples does he have left - well",
        "Now say: If Mary has 30 apples and gives Bob 7 apples to eat, how many apples does he have left?",
        "How many apples does the shop have left when the farm sends none and we eat some of them today",
        "too short", None, "",
    ]
    docs = documents(spark, texts)
    assert sorted((r.doc_id, r.item_id, r.exact) for r in leaks.find_leaks(docs, benchmark).collect()) == [(0, 1, True), (1, 1, False)]
    assert sorted(r.doc_id for r in leaks.without_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {
            "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
        }[kind]

    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_leaks_with_a_changed_word_are_found(spark):
    item = "The farmer walked to the old market with the brown horse because the farmer wanted to sell the young calf before the cold winter came to the valley"
    edited = item.replace("because the farmer", "because the widow")
    found = leaks.find_leaks(documents(spark, [item, edited]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.exact) for r in found.collect()) == [(0, 28, True), (1, 28, True)]


def test_identifiers_equal_the_plain_patterns(spark):
    rng = random.Random(6)
    # Made-up identifiers and fragments of them.
    parts = ["a@b.c", "@d.e", "x_y", ".", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111", " ", "+1 (988) 555-2485", "+12", "😀", "é", "-", "007", "(", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(400)] + [None, "a@b.cc " * 900]
    found = personal_data.find_personal_data(documents(spark, texts)).select("doc_id", personal_data.written_spans(list(PLAIN)).alias("s"))
    got = dict(map(tuple, found.collect()))
    assert [got[i] for i in range(len(texts))] == [plain_spans(t) for t in texts]


def letters(rng, n):
    """Made-up words."""
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)]


def test_terms_that_disclose_an_address_are_generalised(spark):
    rng = random.Random(4)
    # Made-up people and addresses: one in running text, one in a fixed signature, one only in
    # edited copies of a single text.
    running = [" ".join([*letters(rng, 9), "Zorbas wrote from zor@bas.org about", *letters(rng, 9)]) for _ in range(9)]
    signed = [" ".join(letters(rng, 20)) + " Best regards, Quillon of the northern sales office qui@llon.org" for _ in range(9)]
    text = letters(rng, 60)
    copies = [" ".join([*text[:i], "edited", *text[i + 1 :], "Vexley vex@ley.org", *text[:20]]) for i in range(40)]
    others = [f"someone{i} wrote from q{i}@x.org about things today" for i in range(300)] + ["regards to the northern sales office of all"] * 30
    texts = ["Then Zorbas left QUILLON; and Vexley", *running, *signed, *copies, *others, None, ""]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs)
    clean = {r.doc_id: r.text for r in personal_data.generalise(found).collect()}
    assert clean[0] == "Then <TERM> left <TERM>; and Vexley"
    assert clean[1] == running[0].replace("Zorbas", "<TERM>").replace("zor@bas.org", "<EMAIL>")
    assert clean[10] == signed[0].replace("Quillon", "<TERM>").replace("qui@llon.org", "<EMAIL>")
    assert clean[19] == copies[0].replace("vex@ley.org", "<EMAIL>")
    assert clean[len(texts) - 2] is None

    # The same terms by plain counts of documents.
    near, holding = {}, {}
    for i, one in enumerate(texts[:-2]):
        for word in set(re.findall(r"[^\W_]+", one.lower())):
            holding.setdefault(word, set()).add(i)
        for m in re.finditer(PLAIN["email"], one):
            around = re.sub(r"^\w+", "", one[max(m.start() - 48, 0) : m.start()]) + " " + re.sub(r"\w+$", "", one[m.end() : m.end() + 48])
            for word in set(re.findall(r"[^\W_]+", around.lower())) | {""}:
                near.setdefault((m[0], word), set()).add(i)
    mentions = sum(len(docs) for (_, word), docs in near.items() if not word)
    expected = {}
    for (entity, word), together in near.items():
        share = len(together) / len(holding.get(word, texts))
        bits = np.log2(share * mentions / len(near[entity, ""]))
        copied = entity == "vex@ley.org"
        if word and len(together) >= 3 and not copied and share >= 0.5 and bits >= 5:
            expected[entity, word] = (round(share, 9), round(bits, 9))
    terms = personal_data.disclosing_terms(docs, personal_data.find_identifiers(docs)).collect()
    assert {(r.entity, r.term): (round(r.share, 9), round(r.bits, 9)) for r in terms} == expected


def test_texts_are_not_shuffled_for_their_terms(spark):
    rng = random.Random(4)
    texts = [" ".join([*letters(rng, 9), "Zorbas wrote from zor@bas.org about", *letters(rng, 9)]) for _ in range(9)] + [f"q{i}@x.org" for i in range(300)]
    found = personal_data.find_personal_data(documents(spark, texts)).select("doc_id", personal_data.written_spans(personal_data.KINDS))
    plan = found._jdf.queryExecution().explainString(found._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: (.*)", plan)
    assert moved and not any("text#" in columns for columns in moved)


def test_sketches_are_worked_out_once_a_text(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(personal_data, "stored", stored)
    docs = documents(spark, ["ask ann at ann@example.org or +1 202 555 0100"])  # made up for this test
    personal_data.disclosing_terms(docs, personal_data.find_identifiers(docs))
    sketches = [line for line in plans[0].splitlines() if "sort_array" in line]
    # In a generator it's a column of the text, not of each of its words near an identifier.
    assert len(sketches) == 1 and "Generate inline" in sketches[0]


def test_personal_data_in_an_empty_table(spark):
    assert personal_data.find_personal_data(documents(spark, []).limit(0)).count() == 0


def test_questions_full_of_figures_are_found_whole(spark):
    items = [
        (1, "A train travels 60 km in 2 hours and 90 km in 3 hours. What is its mean speed?"),
        (2, "What is 17 plus 25?"),
        (3, "2 3 5 7 11 13 17 19 23"),
        (4, "Why?"),
    ]
    texts = [
        "Q: " + items[0][1] + " A: 30",
        "A train travels 80 km in 4 hours and 70 km in 5 hours. What is its mean speed?",
        "A train travels 80 km in 4 hours and 80 km in 5 hours. What is its mean speed?",  # 80 stands for two values
        "The boat was gone in 3 hours. What is its mean speed?",
        "so what is 17 plus 25 then", "so what is 17 plus 26 then", "what is",
        "primes: 2 3 5 7 11 13 17 19 23 29", "1 2 3 4", "Why?", None, "", "60 km in 2 hours and 90 km " * 3000,
    ]
    found = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found.collect()) == [(0, 1, True), (1, 1, False), (4, 2, True), (7, 3, True)]


def test_equal_vectors_are_ranked_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 50)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 64)).astype(np.float32)
    equal = [3, 77, 150, 222, 301, 399]
    x[equal] = x[0] * 2
    table = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, vector array<float>")
    found = neighbours.nearest(table, table.where("id = 0"), k=6).orderBy("rank").collect()
    assert [r.id for r in found] == equal and len({r.score for r in found}) == 1


def test_pipeline_keeps_columns_of_any_name(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = ["score", "predicted", "_row", "_key", "size", "target", "taken", "_group", "repeats", "other_columns", "a.b"]
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, root)
        assert done.columns == docs.columns + (["repeats_"] if name == "mixing" else []), name
        rows = done.collect()
        assert rows and all(row[c] == f"{c}{row.doc_id}" for row in rows for c in names), name


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns, name
        assert stage(spark, docs.limit(0), root).count() == 0, name
    final = corpus_pipeline.run(spark, root)
    assert final.columns == [*docs.columns, "repeats"] and 0 < final.count() <= docs.count()
    assert final.where(~F.col("repeats").between(1, 3)).count() == 0
