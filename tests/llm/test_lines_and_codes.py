"""Common lines, fill-in-the-middle texts and vector codes, against plain versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from healthspark.llm import balltree, infilling, repeatedlines, vectorcodes

#: The last columns have names that the operators use themselves.
DOCS = "doc_id long, text string, key string, doc int, line int, output string"
ODD = [None, "", "\n", " \t\n\n x", "é" * 5, "\U0001f600 漢字\r\nb\x0b", "Word \n" * 3000, "a <P> b", "x" * 70_000]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "k", 1, 2, "o") for row in rows], DOCS)


def folded(line):
    line = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


@pytest.fixture()
def many_tasks(spark):
    """Small tables stay in many tasks, so that keys go on from one to the next."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("least, characters", [(3, 1), (10, 1), (2, 4)])
def test_common_lines_go_from_every_document(spark, many_tasks, least, characters):
    rng = random.Random(least)
    pool = [f"line {i}" for i in range(60)] + ["Everywhere", "  EVERYWHERE\r", "everywhere", "", "é", "abc"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9)))) for i in range(150)]
    rows += [(1000 + i, text) for i, text in enumerate(ODD)]
    # Documents without an id, copies of a row, and two texts under one id.
    rows += [(None, "twice\nline 1"), (None, "twice"), (7, "twice"), rows[3], rows[3]]
    found = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            found[folded(line)].add((doc_id, text or ""))
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(folded(x)) < characters or len(found[folded(x)]) < least]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = repeatedlines.drop_common_lines(frame(spark, rows).repartition(5), least, characters).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_tables_without_lines_to_drop(spark):
    assert repeatedlines.drop_common_lines(frame(spark, [])).count() == 0
    (row,) = repeatedlines.drop_common_lines(frame(spark, [(1, None)])).collect()
    assert tuple(row) == (1, "", 1, 0)


def test_line_digests_of_a_stored_table(spark, scratch_dir):
    rows = [(i, f"own {i}\n Footer") for i in range(10)]
    frame(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    got = repeatedlines.documents_without_common_lines(spark, scratch_dir).collect()
    assert {tuple(r) for r in got} == {(i, 2, 1, hashlib.sha256(f"own {i}".encode()).hexdigest()) for i in range(10)}


def test_bitmaps_keep_what_lies_behind_them():
    for dropped, lines in (([0], 1), ([0], 12), ([2, 7, 8], 9), ([5], 40)):
        keep = repeatedlines.unpack_bitmap(repeatedlines.pack_bitmap(np.array(dropped)), lines)
        assert np.flatnonzero(~keep).tolist() == dropped and len(keep) == lines


def plain_arrangement(doc_id, text):
    """Form, cuts and output for the standard markers and shares."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_at_characters_and_can_be_restored(spark, scratch_dir):
    rng = random.Random(5)
    words = ["plain", "wörter", "漢字", "\U0001f600", "<", "S>", "\n"]
    shared = " ".join(rng.choice(words) for _ in range(2000))
    texts = [*ODD, *(f"{i} " * (i % 7) + shared[: rng.randrange(9000)] + shared[i:] for i in range(60))]
    rows = [*enumerate(texts), (None, "no id"), (3, "again"), (3, "again")]
    table = frame(spark, rows)
    got = infilling.fill_in_middle(table).collect()
    want = [plain_arrangement(*row) for row in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(infilling.restore(r.output.encode(), r.form).decode() for r in got) == sorted(t or "" for _, t in rows)

    table.write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = infilling.document_arrangements(spark, scratch_dir).collect()
    stated = [(*w[:5], sha(w[5]), sha(text or "")) for w, (_, text) in zip(want, rows)]
    assert sorted(map(tuple, digests), key=str) == sorted(stated, key=str)
    assert infilling.fill_in_middle(frame(spark, [])).count() == 0


def test_equal_passages_give_equal_chunks():
    passage = np.random.default_rng(2).integers(32, 127, 20_000).astype(np.uint8)
    ends = infilling.chunk_ends(passage)
    assert 10 < len(ends) < 120
    moved = infilling.chunk_ends(np.concatenate((np.full(333, 65, np.uint8), passage)))
    assert set(ends + 333) <= set(moved.tolist())


def nearest(points, entries):
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("count, spread", [(1, 300), (130, 300), (3000, 300), (3000, 2), (900, 0), (500, 1 << 26)])
def test_balls_find_the_same_entries_as_all_distances(count, spread):
    rng = np.random.default_rng(count)
    points = rng.integers(-spread, spread + 1, (count, 6)) + rng.integers(0, 3, (count, 1)) * spread * 5 // 9
    entries = points[:100]
    codes, errors = nearest(points, entries)
    tree = balltree.BallTree(points)
    got = tree.codes(entries)
    assert (got[0] == codes).all() and (got[1] == errors).all()
    counts, sums = tree.totals(entries)
    assert counts.tolist() == np.bincount(codes, minlength=len(entries)).tolist()
    assert all((sums[i] == points[codes == i].sum(axis=0)).all() for i in range(len(entries)))


def test_vector_codes_equal_plain_rounds(spark, scratch_dir):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(700, 10)).round(3)
    vectors[20] = vectors[4]
    rows = [(int(i), v.tolist(), None if i % 5 == 0 else int(i % 3), "x") for i, v in zip(rng.permutation(700), vectors)]
    left_out = [None, [], [1.0] * 9, [None] + [1.0] * 9, [float("nan")] * 10, [float("inf")] * 10]
    odd = [(1000 + i, v, 1, "x") for i, v in enumerate(left_out)]
    schema = "vec_id long, embedding array<double>, label int, code string"
    table = spark.createDataFrame([*rows, *odd], schema)
    table.repartition(3).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = vectorcodes.embedding_codes(spark, scratch_dir).collect()

    rows.sort(key=lambda row: row[0])
    whole = np.floor(np.array([row[1] for row in rows]) * 1024).astype(int)
    parts = np.split(whole, [3, 6, 8], axis=1)
    books = [part[:256].copy() for part in parts]
    for _ in range(4):
        for part, book in zip(parts, books):
            codes, _ = nearest(part, book)
            for i in np.unique(codes):
                book[i] = part[codes == i].sum(axis=0) // (codes == i).sum()
    found = [nearest(part, book) for part, book in zip(parts, books)]
    errors = sum(e for _, e in found)
    by_label = defaultdict(int)
    for row, error in zip(rows, errors):
        by_label[row[2]] += int(error)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    want = [
        (row[0], "".join(f"{codes[i]:02x}" for codes, _ in found), int(errors[i]), by_label[row[2]], digest)
        for i, row in enumerate(rows)
    ]
    assert sorted(map(tuple, got)) == want

    codes, codebooks = vectorcodes.compress_vectors(table.drop("label").limit(0))
    assert codes.count() == 0 and codebooks == []
