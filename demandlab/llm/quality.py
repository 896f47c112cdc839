"""Document quality by regularised quadratic discriminant analysis.

Every whole text is described by transformed statistics of its characters, words and
lines.  Each label's mean and covariance come from sums over all labelled rows that Spark
adds up; covariances shrink towards their diagonal.  The Cholesky factors are cached with
the model, and a score compares the two Mahalanobis log densities and the label shares.

Rows without a label are not learned from.  Null texts count as empty; they get the score
of an empty text.  Repeated rows are scored, and learned from, one by one.  With only one label
present every score is that label's share, without any label one half.  An empty table gives
an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.llm.blocks import text_slices

STATISTICS = [
    "log words", "log word length", "log line length", "upper case", "digits", "non-ASCII", "exclamation marks",
    "bars", "sentence marks", "other marks", "distinct words", "commonest word", "distinct lines", "long words",
    "marked words", "distinct starts",
]


def text_statistics(text: str | None) -> list[float]:
    """The statistics named in ``STATISTICS``; shares are stretched near zero by a square root."""
    from collections import Counter

    import numpy as np

    data = (text or "").encode()
    n = len(data)
    if not data.strip():
        return [0.0] * len(STATISTICS)
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    seen = Counter(words)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    sentence = count[44] + count[46] + count[63]
    share = lambda part, whole: float(part / whole) ** 0.5
    return [
        float(np.log1p(len(words))),
        float(np.log(n / len(words))),
        float(np.log(n / len(lines))),
        share(count[65:91].sum(), n),
        share(count[48:58].sum(), n),
        share(count[128:].sum(), n),
        share(count[33], n),
        share(count[124], n),
        share(sentence, n),
        share(marks - sentence - count[33] - count[124], n),
        len(seen) / len(words),
        share(max(seen.values()), len(words)),
        share(len(set(lines)), len(lines)),
        share(sum(k for w, k in seen.items() if len(w) > 20), len(words)),
        share(sum(k for w, k in seen.items() if w[-1] < 48 or w[-1] == 124), len(words)),
        share(len({w[:3] for w in seen}), len(seen)),
    ]


def statistics(docs: DataFrame, text_col: str = "text", out_col: str = "stats") -> DataFrame:
    """Add the text's statistics; other columns stay, the text is dropped."""
    import pyarrow as pa

    kept = docs.drop(out_col)
    rest = [x for x in kept.columns if x != text_col]

    def run(batches):
        for part in (part for batch in batches for part in text_slices(batch, text_col)):
            stats = [text_statistics(x) for x in part.column(text_col).to_pylist()]
            yield part.select(rest).append_column(out_col, pa.array(stats, pa.list_(pa.float64())))

    return kept.mapInArrow(run, kept.select(rest).schema.add(out_col, T.ArrayType(T.DoubleType())))


@dataclass(frozen=True)
class Discriminant:
    """Means, Cholesky factors of the inverse-free densities, and log shares per label (0, 1)."""

    means: tuple
    factors: tuple
    shares: tuple

    def scores(self, rows):
        """Probability of label 1 for a matrix of statistics."""
        import numpy as np

        if min(self.shares) == 0:
            return np.full(len(rows), float(self.shares[1]) if sum(self.shares) else 0.5)
        logs = []
        for mean, factor, share in zip(self.means, self.factors, self.shares):
            away = np.linalg.solve(factor, (rows - mean).T)
            logs.append(np.log(share) - np.log(np.diag(factor)).sum() - 0.5 * (away**2).sum(0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, label_col: str = "label", stats_col: str = "stats", shrinkage: float = 32.0) -> Discriminant:
    """Fit on all rows with label 0 or 1; only summed moments reach the driver.

    ``shrinkage`` counts as so many rows of each label that know only the variances.
    """
    import numpy as np
    import pandas as pd

    def moments(batches):
        for batch in batches:
            for label, part in batch.groupby("label"):
                x = np.column_stack([np.ones(len(part)), np.stack(part["stats"].to_list())])
                sums = (x.T @ x).ravel()
                yield pd.DataFrame({"label": int(label), "place": np.arange(len(sums)), "value": sums})

    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("label"), F.col(stats_col).alias("stats")
    )
    summed = rows.mapInPandas(moments, "label int, place int, value double").groupBy("label", "place").agg(F.sum("value"))
    size = len(STATISTICS) + 1
    total = np.zeros((2, size * size))
    for label, place, value in summed.collect():
        total[label, place] = value
    counts, means, covs = total[:, 0], [], []
    for x in total.reshape(2, size, size):
        n = max(x[0, 0], 1)
        means.append(x[0, 1:] / n)
        covs.append(x[1:, 1:] / n - np.outer(means[-1], means[-1]))
    shares = counts / max(counts.sum(), 1)
    pooled = np.diag(shares[0] * covs[0] + shares[1] * covs[1]) + 1e-4
    factors = []
    for n, cov in zip(counts, covs):
        kept = n / (n + shrinkage)
        spread = (np.diag(cov) + pooled) / 2
        factors.append(np.linalg.cholesky(kept * cov + (1 - kept) * np.diag(spread) + 1e-6 * np.eye(size - 1)))
    return Discriminant(tuple(means), tuple(factors), tuple(shares))


def score(described: DataFrame, model: Discriminant, stats_col: str = "stats", out_col: str = "score") -> DataFrame:
    """Replace the statistics by the probability of label 1."""
    import numpy as np
    import pyarrow as pa

    rest = [x for x in described.columns if x not in (stats_col, out_col)]

    def run(batches):
        for batch in batches:
            rows = np.array(batch.column(stats_col).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield batch.select(rest).append_column(out_col, pa.array(model.scores(rows), pa.float64()))

    return described.mapInArrow(run, described.select(rest).schema.add(out_col, "double"))


def keep_good(docs: DataFrame, model: Discriminant, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    import numpy as np
    import pyarrow as pa

    def run(batches):
        for part in (part for batch in batches for part in text_slices(batch, text_col)):
            rows = np.array([text_statistics(x) for x in part.column(text_col).to_pylist()], float)
            yield part.filter(pa.array(model.scores(rows.reshape(-1, len(STATISTICS))) >= least))

    return docs.mapInArrow(run, docs.schema)
