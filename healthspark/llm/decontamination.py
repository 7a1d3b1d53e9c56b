"""Find benchmark items that leaked into training documents.

The benchmark items are the indexed side: a BM25 inverted index, small enough to
be sent to every task.  Each passage of each document is a query against it, and
block-max WAND retrieves every item whose score reaches the threshold, skipping
items that cannot.  Scores are shares of what an item scores against itself, so
that one threshold suits short and long items.  A retrieved item counts as leaked
if enough word triples of both its question and its answer stand close together there.
Halves of one or two words must stand there whole.  In scripts without spaces, such as
Chinese and Thai, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.llm.textbatches import NOT_ALPHANUMERIC, U64, Words, distinct, shingle_hashes, text_slices
from healthspark.session import cut_lineage
from healthspark.sources.tables import read_table

#: Share of an item's own BM25 score that a passage must reach.
SCORE_SHARE = 0.4
#: Share of word triples that must be found, of the question and of the answer.
OVERLAP_SHARE = 0.5
TRIPLE = 3
K1, B = 1.2, 0.75
#: Items of one posting block; its largest score lets the search skip the block.
BLOCK_ITEMS = 16
#: Items of up to so many words share an index; longer ones have one for each doubling.
SHORT_WORDS = 32
#: Items of up to so many words must stand in one piece.
WHOLE_WORDS = 6
#: Items searched in one pass over the documents, which bounds the index of a task.
ITEMS_PER_PASS = 20_000

SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def text_words(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each text."""
    out = []
    for first, last, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = Words(data, offsets, NOT_ALPHANUMERIC, split_unspaced=True)
        out += [words.hashes[words.first[i] : words.first[i + 1]] for i in range(last - first)]
    return out


@dataclass
class WordStatistics:
    """How many items there are, their mean length, and how many of them hold each word.

    Words are sorted; a word that is not listed is held by one item.
    """

    items: int
    mean_length: float
    words: np.ndarray
    holders: np.ndarray

    def held_by(self, words: np.ndarray) -> np.ndarray:
        if len(self.words) == 0:
            return np.ones(len(words), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.holders[place], 1)

    def of_items(self, items: list[tuple[int, str]]) -> WordStatistics:
        """The part that these items need."""
        own = distinct(np.concatenate([np.empty(0, U64), *text_words([text for _, text in items])]))
        kept = np.isin(self.words, own)
        return WordStatistics(self.items, self.mean_length, self.words[kept], self.holders[kept])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items that hold each word; a row without a word has all items and their length."""
    for batch in batches:
        texts = [words for words in text_words(batch.column("text").to_pylist()) if len(words)]
        words, holders = np.unique(np.concatenate([np.empty(0, U64), *map(distinct, texts)]), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None, *words.view(np.int64).tolist()], pa.int64()),
                pa.array([len(texts), *holders.tolist()], pa.int64()),
                pa.array([sum(map(len, texts)), *[0] * len(words)], pa.int64()),
            ],
            names=["word", "items", "length"],
        )


def word_statistics(items: DataFrame) -> WordStatistics:
    """Word statistics of all ``items`` (``text``)."""
    counts = items.select("text").mapInArrow(_count_words, "word long, items long, length long")
    counts = counts.groupBy("word").agg(F.sum("items").alias("items"), F.sum("length").alias("length"))
    table = counts.where("word is null or items > 1").toArrow()
    total = table.filter(pc.is_null(table["word"])).to_pylist() or [{"items": 0, "length": 0}]
    table = table.filter(pc.is_valid(table["word"]))
    words = table["word"].to_numpy().astype(np.int64).view(U64)
    order = np.argsort(words)
    number = total[0]["items"]
    return WordStatistics(number, total[0]["length"] / max(number, 1), words[order], table["items"].to_numpy()[order])


def length_band(size: int) -> int:
    """Length of the longest items that share an index with items of ``size`` words."""
    return max(SHORT_WORDS, 1 << max(size - 1, 0).bit_length())


def indexes_by_length(items: list[tuple[int, str]], statistics: WordStatistics) -> list[ItemIndex]:
    """An index for each band of item lengths, so that passages suit their items."""
    bands: dict[int, list[tuple[int, str]]] = {}
    for item, words in zip(items, text_words([text for _, text in items])):
        if len(words):
            bands.setdefault(length_band(len(words)), []).append(item)
    return [ItemIndex(band, statistics) for _, band in sorted(bands.items())]


class ItemIndex:
    """BM25 postings of the items, with the largest score of each term and block.

    Words are weighted by ``statistics``, or by these items alone.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: WordStatistics | None = None):
        words = text_words([text for _, text in items])
        kept = [(i, w) for (i, _), w in zip(items, words) if len(w)]
        lengths = np.array([len(w) for _, w in kept], dtype=np.int64)
        #: Passages are as long as the longest item can be, and half of each is in the next.
        self.step = length_band(int(lengths.max(initial=0))) // 2
        self.terms, term = np.unique(np.concatenate([w for _, w in kept] or [np.empty(0, U64)]), return_inverse=True)
        item = np.repeat(np.arange(len(kept)), lengths)
        pairs, counts = np.unique(term * max(len(kept), 1) + item, return_counts=True)
        term, item = np.divmod(pairs, max(len(kept), 1))
        if statistics is None:
            holders = np.bincount(term, minlength=len(self.terms))
            number, mean_length = len(kept), lengths.mean() if len(kept) else 1
        else:
            holders = statistics.held_by(self.terms)
            number, mean_length = statistics.items, statistics.mean_length
        idf = np.log1p((number - holders + 0.5) / (holders + 0.5))
        norm = K1 * (1 - B + B * lengths / mean_length)
        scores = idf[term] * counts * (K1 + 1) / (counts + norm[item])
        own = np.bincount(item, weights=scores, minlength=len(kept))
        scores /= own[item]
        # Items with similar totals stand together, which keeps block maxima tight.
        order = np.argsort(own, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        item = place[item]
        sort = np.lexsort((item, term))
        self.posting_items, self.posting_scores = item[sort], scores[sort]
        self.first = np.searchsorted(term[sort], np.arange(len(self.terms) + 1))
        self._postings: dict[int, tuple] = {}
        self.items = [kept[i] for i in order]
        self._split_rare(term, item, scores, np.argsort(np.argsort(-holders, kind="stable"), kind="stable"))
        self.halves = [self._halves(w) for _, w in self.items]

    def _split_rare(self, term: np.ndarray, item: np.ndarray, scores: np.ndarray, rarity: np.ndarray) -> None:
        """Set apart the postings that decide whether a passage can reach an item.

        Nearly every passage has the commonest words.  Each item's commonest words,
        up to half the threshold in sum, count as always present (``assumed``); a
        passage must earn the rest from the postings of the item's other words.
        """
        by_item = np.lexsort((rarity[term], item))
        term, item, scores = term[by_item], item[by_item], scores[by_item]
        sums = np.cumsum(scores)
        starts = np.searchsorted(item, item)
        sums -= sums[starts] - scores[starts]
        rare = sums > SCORE_SHARE / 2
        self.assumed = np.bincount(item[~rare], weights=scores[~rare], minlength=len(self.items))
        sort = np.argsort(term[rare], kind="stable")
        self.rare_items, self.rare_scores = item[rare][sort], scores[rare][sort]
        self.rare_first = np.searchsorted(term[rare][sort], np.arange(len(self.terms) + 1))

    def reachable(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Passages, given with their distinct terms, that may reach some item."""
        counts = self.rare_first[term + 1] - self.rare_first[term]
        ends = np.cumsum(counts)
        posting = np.arange(ends[-1]) + np.repeat(self.rare_first[term] - ends + counts, counts)
        pairs = np.repeat(passage, counts) * len(self.items) + self.rare_items[posting]
        order = np.argsort(pairs, kind="stable")
        pairs, scores = pairs[order], self.rare_scores[posting][order]
        if len(pairs) == 0:
            return pairs
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        passage, item = np.divmod(pairs[starts], len(self.items))
        return distinct(passage[np.add.reduceat(scores, starts) + self.assumed[item] >= SCORE_SHARE * 0.999])

    @staticmethod
    def _halves(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Word runs of an item's question, its first half, and of its answer.

        Runs are triples, or as long as a half of fewer words; each half has their length.
        """
        middle = (len(words) + 1) // 2
        halves = words[:middle], words[middle:] if middle < len(words) else words
        return [(min(TRIPLE, len(half)), np.unique(shingle_hashes(half, TRIPLE))) for half in halves]

    def overlaps(self, item: int, near: np.ndarray) -> tuple[float, float]:
        """Shares of an item's question and answer in the stretch of ``near`` that has most of both.

        A stretch is as long as the item, and up to twice as long for long items, which
        leaves room for words put between.
        """
        length = len(self.items[item][1])
        reach = length + max(0, length - WHOLE_WORDS)
        found = []  # begin, end, half and run of each match
        for half, (size, wanted) in enumerate(self.halves[item]):
            runs = shingle_hashes(near, size)
            place = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
            at = np.flatnonzero(wanted[place] == runs) if len(near) >= size else np.empty(0, np.int64)
            if len(distinct(place[at])) < OVERLAP_SHARE * len(wanted):
                return 0.0, 0.0
            found += zip(at.tolist(), (at + size).tolist(), [half] * len(at), place[at].tolist())
        sizes = [len(wanted) for _, wanted in self.halves[item]]
        seen: tuple[dict[int, int], dict[int, int]] = {}, {}
        best = (0.0, 0.0)
        entering, added = sorted(found, key=lambda match: match[1]), 0
        for begin, _, half, run in sorted(found):
            while added < len(entering) and entering[added][1] <= begin + reach:
                _, _, other, new = entering[added]
                seen[other][new] = seen[other].get(new, 0) + 1
                added += 1
            best = max(best, (len(seen[0]) / sizes[0], len(seen[1]) / sizes[1]), key=lambda shares: (min(shares), shares))
            seen[half][run] -= 1
            if not seen[half][run]:
                del seen[half][run]
        return best

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that some item has, and their terms."""
        if len(self.terms) == 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        position = np.flatnonzero(self.terms[term] == hashes)
        return position, term[position]

    def postings(self, term: int) -> tuple[list[int], list[float], float, dict[int, float]]:
        """A term's items, their scores, the largest score, and the largest of each block."""
        if term not in self._postings:
            low, high = self.first[term], self.first[term + 1]
            items, scores = self.posting_items[low:high], self.posting_scores[low:high]
            blocks: dict[int, float] = {}
            for item, score in zip(items.tolist(), scores.tolist()):
                blocks[item // BLOCK_ITEMS] = max(score, blocks.get(item // BLOCK_ITEMS, 0.0))
            self._postings[term] = items.tolist(), scores.tolist(), float(scores.max()), blocks
        return self._postings[term]

    def search(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All items that the distinct terms score at ``least`` or more (block-max WAND)."""
        lists = [[0, *self.postings(int(t))] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda p: p[1][p[0]])
            bound, pivot = 0.0, None
            for entry in lists:
                bound += entry[3]
                if bound >= least:
                    pivot = entry[1][entry[0]]
                    break
            if pivot is None:
                break  # no item from here on can reach the threshold
            block = pivot // BLOCK_ITEMS
            if sum(p[4].get(block, 0.0) for p in lists) < least:
                target = (block + 1) * BLOCK_ITEMS
            else:
                score = 0.0
                for entry in lists:
                    at, items = entry[0], entry[1]
                    while at < len(items) and items[at] < pivot:
                        at += 1
                    if at < len(items) and items[at] == pivot:
                        score += entry[2][at]
                    entry[0] = at
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            for entry in lists:
                at, items = entry[0], entry[1]
                while at < len(items) and items[at] < target:
                    at += 1
                entry[0] = at
            lists = [p for p in lists if p[0] < len(p[1])]
        return found

    def leaks(self, words: Words) -> Iterator[tuple[int, int, float, float, float]]:
        """Leaked items of a slice of texts: text, item, score and both overlaps."""
        position, term = self.look_up(words.hashes)
        if len(position) == 0:
            return
        text = np.searchsorted(words.first, position, side="right") - 1
        passages = np.concatenate(([0], np.cumsum(-(-np.diff(words.first) // self.step))))
        passage = (position - words.first[text]) // self.step
        before = passage > 0
        passage += passages[text]
        # A word belongs to the passage that starts in its step and to the one before.
        size = len(self.terms)
        pairs = distinct(np.concatenate((passage * size + term, (passage[before] - 1) * size + term[before])))
        passage, term = np.divmod(pairs, size)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for number in self.reachable(passage, term):
            low, high = np.searchsorted(passage, (number, number + 1))
            hits = self.search(term[low:high], SCORE_SHARE)
            if not hits:
                continue
            i = int(np.searchsorted(passages, number, side="right")) - 1
            begin = words.first[i] + (number - passages[i]) * self.step
            for item, score in hits:
                reach = 2 * len(self.items[item][1])
                low = max(words.first[i], begin - reach)
                near = words.hashes[low : min(words.first[i + 1], begin + 2 * self.step + reach)]
                shares = self.overlaps(item, near)
                if min(shares) >= OVERLAP_SHARE:
                    best[i, item] = max(best.get((i, item), (0.0, 0.0, 0.0)), (score, *shares))
        for (i, item), values in best.items():
            yield i, self.items[item][0], *values


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in each document.

    ``documents`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored.  Returns a row for each document and leaked item: the best
    passage's score, from 0 to 1, and the shares of the item's question (its first
    half) and answer found near it.

    Null and empty texts have no leaks, on either side.  An item with few words is
    found wherever they stand together.  Repeated documents and items are all
    reported.  An empty table on either side gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))

    items = items.where("text is not null")
    statistics = word_statistics(items)

    def search(chunk: list[tuple[int, str]]) -> DataFrame:
        known = statistics.of_items(chunk)

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = indexes_by_length(chunk, known)
            for batch in batches:
                rows = []
                for first, _, data, offsets in text_slices(batch.column("text")):
                    words = Words(data, offsets, NOT_ALPHANUMERIC, split_unspaced=True)
                    for i, *found in (leak for index in indexes for leak in index.leaks(words)):
                        rows.append((batch.column("doc_id")[first + i].as_py(), *found))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        return texts.mapInArrow(leaks, SCHEMA)

    found, chunk = None, []
    for row in items.toLocalIterator():
        if len(chunk) == ITEMS_PER_PASS:
            # Each pass is finished before the next, so the driver holds the items of one.
            leaks = cut_lineage(search(chunk))
            found, chunk = leaks if found is None else found.union(leaks), []
        chunk.append((row.item_id, row.text))
    return search(chunk) if found is None else found.union(search(chunk))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` that stand in rows of ``documents``."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
