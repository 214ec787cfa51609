"""Hard negatives: vectors of another label that score nearly as high with an
anchor as one of its own label does.

The inner product of two vectors is the sum over segments of their means'
product and of the products of deviations from the mean, times the length.
The deviations' part lies between plus and minus the product of the standard
deviations (Cauchy-Schwarz), so two numbers for each segment bound the score.
Vectors are compared by few long segments first, then by ever shorter ones,
and only what no level could settle is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

_ANCHORS = 4096     # in one block
_ROWS = 8192        # in one block
_SLICE = 1024       # searches and rows that are compared at once
_SEGMENTS = (4, 16)


def usable_vectors(rows: DataFrame, scale: int = 256,
                   id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding") -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers: every component
    times ``scale``, rounded down, so that scores are exact everywhere.

    Rows with a null label or vector, or with a component that is null or not
    finite, are left out.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(F.col(label_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.transform(vector_column, lambda x: F.floor(
            x.cast("double") * scale).cast("double")).alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5,
                   negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its ``positives``.

    ``vectors`` is what :func:`usable_vectors` returns, all of one length;
    ``is_anchor`` is a condition on its columns.  Positives are the rows of
    the anchor's label that score highest with it, itself apart.  Negatives
    have another label and score at most as high as the positive, and at least
    ``low_percent`` per cent of that.  Equal scores are taken by ascending id.
    An anchor without positives, and a positive without negatives, has no row.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors and rows are dealt into blocks of bounded size, and every block of
    anchors meets every block of rows in a group of its own, which returns
    only its best rows.  That takes two passes, as the positives' scores bound
    those of the negatives.
    """
    vectors = stored(vectors, "vectors")
    anchors = stored(vectors.where(is_anchor), "anchors")
    blocks = anchors.count() // _ANCHORS + 1, vectors.count() // _ROWS + 1
    same_label = anchors.withColumn("bound", F.lit(None).cast("double"))
    best = stored(_best(same_label, vectors, blocks, positives, low_percent)
                  .select("anchor", F.col("id").alias("positive_id"),
                          F.col("score").alias("bound")), "positives")
    bounds = best.select(F.col("anchor").alias("id"), "bound").distinct()
    found = _best(anchors.join(bounds, "id"), vectors, blocks, negatives,
                  low_percent)
    return best.join(found, ["anchor", "bound"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank",
        F.col("id").alias("negative_id"),
        F.col("bound").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))


def _best(searches: DataFrame, vectors: DataFrame, blocks: tuple[int, int],
          k: int, low_percent: int) -> DataFrame:
    """The ``k`` best rows for each search, with their ``rank``."""
    search_blocks, row_blocks = blocks

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def compare(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return best_of_group(some, rows, k, low_percent)

    left = searches.select("*", dealt(search_blocks).alias("block"),
                           each(row_blocks).alias("part"))
    right = vectors.select("*", dealt(row_blocks).alias("part"),
                           each(search_blocks).alias("block"))
    found = left.groupBy("block", "part").cogroup(
        right.groupBy("block", "part")).applyInPandas(
        compare, "anchor long, bound double, id long, score double")
    order = Window.partitionBy("anchor", "bound").orderBy(
        F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k)


def best_of_group(searches: pd.DataFrame, rows: pd.DataFrame, k: int,
                  low_percent: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each search: of its own label where its
    ``bound`` is missing, else of others with a score up to ``bound``."""
    rows = rows.sort_values("id", ignore_index=True)
    some = [_search(searches[i:i + _SLICE], rows, k, low_percent)
            for i in range(0, len(searches), _SLICE)] if len(rows) else []
    return pd.concat(some) if some else pd.DataFrame(
        {"anchor": [], "bound": [], "id": [], "score": []})


def _search(searches: pd.DataFrame, rows: pd.DataFrame, k: int,
            low_percent: int) -> pd.DataFrame:
    labels = pd.factorize(pd.concat([searches["label"], rows["label"]]))[0]
    own, other = labels[:len(searches)], labels[len(searches):]
    own_id, other_id = searches["id"].to_numpy(), rows["id"].to_numpy()
    a, x = np.stack(searches["vector"]), np.stack(rows["vector"])
    levels = list(zip(_summaries(a), _summaries(x)))
    bound = searches["bound"].to_numpy(float)
    same = np.isnan(bound)
    most = np.where(same, np.inf, bound)
    least = np.where(same, -np.inf, np.ceil(low_percent * bound / 100))

    best = np.zeros((3, 0))   # search, score below zero, row
    for start in range(0, len(rows), _SLICE):
        part = slice(start, start + _SLICE)
        open_ = ((own[:, None] == other[part]) == same[:, None]) \
            & (own_id[:, None] != other_id[part])
        for (mean, spread), (means, spreads) in levels:
            near, there = open_.any(axis=1), open_.any(axis=0)
            middle = mean[near] @ means[part][there].T
            reach = spread[near] @ spreads[part][there].T + 0.5
            open_[np.ix_(near, there)] &= \
                (middle + reach >= least[near, None]) \
                & (middle - reach <= most[near, None])
        near, there = open_.any(axis=1), open_.any(axis=0)
        scores = a[near] @ x[part][there].T
        i, j = np.nonzero(open_[np.ix_(near, there)]
                          & (scores >= least[near, None])
                          & (scores <= most[near, None]))
        best = np.concatenate((best, (
            np.flatnonzero(near)[i], -scores[i, j],
            start + np.flatnonzero(there)[j])), axis=1)
        best = best[:, np.lexsort(best[::-1])]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        best, place = best[:, place < k], place[place < k]
        # From now on a row must reach what the last of k has.
        full = best[:, place == k - 1]
        least[full[0].astype(int)] = -full[1]
    search, row = best[0].astype(int), best[2].astype(int)
    return pd.DataFrame({"anchor": own_id[search], "bound": bound[search],
                         "id": other_id[row], "score": -best[1]})


def _summaries(vectors: np.ndarray) -> Iterator[tuple]:
    """Mean and standard deviation of each segment, for few segments and for
    more, both times the root of its length."""
    size = vectors.shape[1]
    for n in _SEGMENTS:
        if n < size:
            starts = np.arange(n) * size // n
            lengths = np.diff(np.append(starts, size))
            mean = np.add.reduceat(vectors, starts, axis=1) / lengths
            rest = vectors - np.repeat(mean, lengths, axis=1)
            yield mean * np.sqrt(lengths), np.sqrt(
                np.add.reduceat(rest ** 2, starts, axis=1))
