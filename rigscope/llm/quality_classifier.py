"""Score text quality with a kernel ridge classifier over document statistics.

Random Fourier features (Rahimi and Recht) turn the Gaussian kernel into a plain
inner product, so ridge regression needs only sums over rows: every task adds its
share of the normal equations. Isotonic regression then maps the ridge output to
the observed share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import batch, staged, summed

FEATURES = 192
_STATISTICS = "doc_id long, statistics array<double>"


def _class_of_bytes() -> np.ndarray:
    """One column per class of UTF-8 bytes: lower case, upper case, digits, blanks,
    line ends, sentence marks, other ASCII marks, bytes beyond ASCII."""
    classes = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
               b".,;:'\"?-", b"!#$%&()*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
    return np.stack([np.isin(np.arange(256), list(c)) for c in classes], axis=1).astype(np.float64)


_CLASSES = _class_of_bytes()


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form, not its topic; all finite for any text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = (counts @ _CLASSES) / max(1, len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n = max(1, len(words))
    used = counts[counts > 0] / max(1, len(data))
    return [*np.sqrt(shares).tolist(), np.log1p(len(words)), np.log1p(len(data) / n), len(set(words)) / n ** 0.8,
            len(set(lines)) / max(1, len(lines)), np.log1p(len(words) / max(1, len(lines))),
            float(-(used * np.log2(used)).sum()), sum(len(w) < 4 for w in words) / n]


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every row of ``docs``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield batch(_STATISTICS, [(d, text_statistics(t.as_py())) for d, t in zip(part["doc_id"].to_pylist(), part["text"])])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, _STATISTICS)


@dataclass
class QualityModel:
    """``weights`` act on cosines of ``directions`` and ``phases``; ``steps`` is the
    calibration, from ridge output (first row) to probability (second row)."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(standard @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """The calibrated score; the raw output breaks ties within a step."""
        raw = self.ridge(statistics)
        return 0.99 * np.interp(raw, *self.steps) + 0.01 / (1 + np.exp(-8 * (raw - 0.5)))


def pool_adjacent(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence to ``values`` by weighted least squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, n + m]
    return np.concatenate([np.full(n, v) for v, _, n in blocks])


def _per_task(rows: DataFrame, sums) -> dict[str, np.ndarray]:
    """Add ``sums(statistics, quality)``, named vectors, over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in batches:
            if part.num_rows:
                x = np.array(part["statistics"].to_pylist(), float)
                for key, value in sums(x, part["quality"].to_numpy(zero_copy_only=False).astype(float)).items():
                    total[key] = total.get(key, 0.0) + value
        yield batch("key string, vector binary", [(k, np.ascontiguousarray(v, float).tobytes()) for k, v in total.items()])

    return summed(rows.select("statistics", "quality").mapInArrow(add, "key string, vector binary"))


def fit(rows: DataFrame, features: int = FEATURES, penalty: float = 1e-3, bins: int = 512) -> QualityModel:
    """Fit a model on ``rows``: ``statistics`` and ``quality`` (1 good, 0 bad).

    Three passes: moments for scaling, the normal equations, and a histogram of
    the ridge output with ``bins`` bins for the calibration. Rows with a null in
    either column teach nothing; without any row, every score is about one half.
    """
    rows = rows.where("statistics is not null and quality is not null")
    moments = _per_task(rows, lambda x, y: {"n": np.array([len(x)]), "x": x.sum(0), "xx": (x * x).sum(0)})
    size = len(text_statistics(None))
    n = moments.get("n", np.zeros(1))[0]
    mean = moments["x"] / n if n else np.zeros(size)
    deviation = np.sqrt(np.maximum(moments["xx"] / n - mean ** 2, 0)) if n else np.ones(size)
    random = np.random.default_rng(11)
    model = QualityModel(mean, np.where(deviation > 1e-6, deviation, 1.0), random.normal(size=(size, features)) / np.sqrt(size),
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([[0.0, 1.0], [0.5, 0.5]]))
    if not n:
        return model

    def equations(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        z = model.features(x)
        return {"zz": (z.T @ z).ravel(), "zy": z.T @ y}

    parts = _per_task(rows, equations)
    weights = np.linalg.solve(parts["zz"].reshape(features + 1, -1) / n + penalty / features * np.eye(features + 1), parts["zy"] / n)
    model = QualityModel(model.mean, model.scale, model.directions, model.phases, weights, model.steps)
    edges = np.linspace(-0.5, 1.5, bins + 1)

    def histogram(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        at = np.clip(np.digitize(model.ridge(x), edges) - 1, 0, bins - 1)
        return {"all": np.bincount(at, minlength=bins), "good": np.bincount(at, y, minlength=bins)}

    seen = _per_task(rows, histogram)
    filled = seen["all"] > 0
    share = pool_adjacent(seen["good"][filled] / seen["all"][filled], seen["all"][filled])
    model.steps = np.stack([((edges[1:] + edges[:-1]) / 2)[filled], share])
    return model


def score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for rows of ``describe``."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x = np.array(part["statistics"].to_pylist(), float).reshape(part.num_rows, -1)
            scores = model.probability(x) if len(x) else np.zeros(0)
            yield batch("doc_id long, score double", list(zip(part["doc_id"].to_pylist(), scores.tolist())))

    return statistics.select("doc_id", "statistics").mapInArrow(predict, "doc_id long, score double")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model fitted on ``labels`` (``doc_id``, ``quality``).

    Only form is judged, so empty and null texts are scored too. Repeated rows
    are scored each; columns besides ``doc_id`` and ``text`` are ignored.
    """
    statistics = staged(describe(docs), "statistics")
    return score(statistics, fit(statistics.join(labels.select("doc_id", "quality"), "doc_id")))
