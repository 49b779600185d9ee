"""Window packing, token alignment and the filter audit against plain versions."""

from __future__ import annotations

import bisect
import os
import random
import re
import struct
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trivet.llm import alignment, filter_audit, packing
from trivet.llm.shipping import ship_package

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")

# Odd texts: control strings, bytes outside the vocabularies, long runs and repeats.
ODD = [
    None, "", " ", "a", "a", "  two  spaces ", "<|endoftext|> </s> <0x41>", "naïve café 日本語 😀", "tab\tand\r\nline\x00end",
    "▁ is changed by one tokenizer", "x" * 5000, " " * 3000 + "far", "\n" * 1200, "12345678901234567890", "word " * 9000, "İSTANBUL ǅ",
]


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def documents(spark, texts):
    """Documents with columns named like outputs, which must not disturb."""
    rows = [(i, t, "here", 7, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, offset int, key string")


# ---------------------------------------------------------------- packing

def test_fullest_choice_equals_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(0, 5))}
        room = rng.randint(0, 70)
        taken = packing.fullest(counts, room)
        assert all(0 < n <= counts[length] for length, n in taken.items())
        sums = {sum(a * n for a, n in zip(counts, some)) for some in product(*(range(n + 1) for n in counts.values()))}
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)


@needs_tokenizers
def test_packed_pieces_are_the_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_A_BATCH", 50)
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["river", "unlikelihood", "of", "Ants,", "it's"], k=rng.randint(0, 400))) for _ in range(900)]
    table = documents(spark, texts).repartition(3)
    pieces = packing.pack_documents(table, window=1024).toPandas()
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = library.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        assert b"".join(rows["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert set(rows["doc_tokens"]) == {len(ids)}
        assert rows["start"].tolist() == np.cumsum([0, *(len(x) // 4 for x in rows["ids"])])[:-1].tolist()
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    sizes = []
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum([0, *(len(x) // 4 for x in rows["ids"])])
        assert rows["offset"].tolist() == ends[:-1].tolist()
        sizes.append(int(ends[-1]))
    assert all(size & size - 1 == 0 and size <= 1024 for size in sizes)
    assert sum(size < 1024 for size in sizes) <= 3 * 10  # at the end of each task only


@needs_tokenizers
def test_packing_without_documents(spark):
    assert packing.pack_documents(documents(spark, ODD).limit(0)).count() == 0
    only = packing.pack_documents(documents(spark, [None])).collect()
    assert [(r.start, bytes(r.ids), r.doc_tokens, r.offset) for r in only] == [(0, struct.pack("<I", 2), 1, 0)]


# ---------------------------------------------------------------- alignment

def test_sparse_product_equals_dense():
    rng = np.random.default_rng(8)
    for _ in range(50):
        a, b = rng.random((6, 9)) < 0.3, rng.random((7, 9)) < 0.3
        rows = [alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (a, b)]
        dense = np.zeros((6, 7), int)
        i, j, value = rows[0].times(rows[1].transposed(9))
        dense[i, j] = value
        assert (dense == a.astype(int) @ b.T.astype(int)).all()


def plain_alignment(texts):
    """Groups and links of every text by the two libraries, one text and one border at a time."""
    files = alignment.tokenizer_files()
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    found = []
    for text in texts:
        streams = [[], []]
        if text:
            ids = first.encode(" " + text, add_special_tokens=False).ids
            streams[0] = [(n, bytes(letters[c] for c in first.id_to_token(n))) for n in ids]
            pieces = [(n, second.id_to_piece(n)) for n in second.encode(text)]
            streams[1] = [(n, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for n, p in pieces]
            if any(b"".join(p for _, p in s) != (" " + text).encode() for s in streams):
                streams = [[], []]
        ends = [np.cumsum([len(p) for _, p in s]).tolist() for s in streams]
        borders = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in borders]
        for side in (0, 1):
            for (n, _), end in zip(streams[side], ends[side]):
                groups[bisect.bisect_left(borders, end)][side].append(n)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((len(streams[0]), len(streams[1]), written, [(a[-1], b[-1]) for a, b in groups]))
    return found


@needs_tokenizers
def test_alignment_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 700)
    monkeypatch.setattr(alignment, "ROWS_AT_ONCE", 90)
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices(["un", "believ", "able ", "é", "ß", " ", ".", "=", "7", "日"], k=60)) for _ in range(80)]
    expected = plain_alignment(texts)
    aligned = alignment.align_texts(documents(spark, texts), *alignment.tokenizer_files())
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, list(zip(r.ids_a, r.ids_b))) for r in aligned.collect()}
    assert got == dict(enumerate(expected))
    assert sum(a > 0 for a, *_ in expected) == len(texts) - 3  # null, empty and the changed text have no tokens

    counts = Counter(link for *_, links in expected for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    strengths = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.link_strengths(aligned).collect()}
    assert strengths == {
        i: (sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links)) for i, (*_, links) in enumerate(expected)
    }


@needs_tokenizers
def test_alignment_without_documents(spark):
    aligned = alignment.align_texts(documents(spark, ODD).limit(0), *alignment.tokenizer_files())
    assert alignment.link_strengths(aligned).count() == 0


# ---------------------------------------------------------------- audit

def plain_audit(rows):
    """The audit of ``(part, failed filters, good, toxic)`` rows by applying every order."""
    table = {}
    for part in {row[0] for row in rows}:
        mine, shares, steps = [row for row in rows if row[0] == part], Counter(), []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                fails = sum(name in row[1] for row in mine)
                shares[name] += len(gone)
                alone = sum(row[1] == name for row in mine)
                steps.append(("".join(order), step, len(left), len(gone), fails - len(gone), alone, sum(r[2] for r in gone), sum(r[3] for r in gone)))
        table |= {(part, order, step): (*figures, shares[order[step - 1]]) for order, step, *figures in steps}
    return table


def test_audit_equals_applying_every_order(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [long, long, long + " A&B", long.upper(), "word " * 70, "WORD$ " * 70, None, "", "short", "short", "é" * 19 + "A", "é" * 20 + "A", "\x1fa\x0bb", long]
    sources = ["x", "y", None, "", "x", "x", "y", "x", "x", "x", "x", "x", "y", "y"]
    docs = spark.createDataFrame([(i, t, s, 5) for i, (t, s) in enumerate(zip(texts, sources))], "doc_id long, text string, source string, failures int")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, None), (1, 0, 1), (5, None, 1), (9, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic, seen, rows = {0, 1, 9}, {1, 5, 9}, set(), []
    for i, (text, source) in enumerate(zip(texts, sources)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": text in seen,
        }
        seen.add(text)
        rows.append((source or "", "".join(name for name, failed in fails.items() if failed), i in good, i in toxic))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_documents(docs, labels).collect()}
    assert got == plain_audit(rows)
    assert filter_audit.audit_documents(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_documents(docs, labels.limit(0)).agg(F.sum("good_lost")).first()[0] == 0
