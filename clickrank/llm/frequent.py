"""Select the most frequent n-grams without a single-partition sort."""

from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from clickrank.functions.draws import uniform
from clickrank.plans.frames import create_local_df


def most_frequent_ngrams(counts: DataFrame, size: int, model_col: str) -> DataFrame:
    """Return approximately the top ``size`` ``gram`` rows by ``uses`` for each of a few models.

    Adds ``rate``, the n-gram's fraction of the model's total uses. The cutoff comes from a histogram
    of ``uses``, which has fewer than ``sqrt(2 n)`` bins for ``n`` total uses. Ties at the cutoff
    are broken by hash.
    """
    histogram = sorted(
        counts.groupBy(model_col, "uses").count().collect(), reverse=True
    )
    cutoffs = []
    for model, bins in groupby(histogram, itemgetter(0)):
        _, frequencies, ngram_counts = np.array(list(bins)).T
        cutoff_bin = min(
            np.searchsorted(np.cumsum(ngram_counts), size), len(ngram_counts) - 1
        )
        excess_fraction = (ngram_counts[: cutoff_bin + 1].sum() - size) / ngram_counts[
            cutoff_bin
        ]
        cutoffs.append(
            (
                model,
                frequencies @ ngram_counts,
                frequencies[cutoff_bin] + excess_fraction,
            )
        )
    cutoffs = create_local_df(
        counts.sparkSession, cutoffs, f"{model_col} int, total long, cut double"
    )
    meets_cutoff = col("uses") + uniform(col("gram")) >= col("cut")
    top_ngrams = counts.join(broadcast(cutoffs), model_col).filter(meets_cutoff)
    return top_ngrams.select(
        *counts.columns, (col("uses") / col("total")).alias("rate")
    )
