"""Language of texts from a small byte-level convolutional network, trained here with numpy.

Filters two, three and four bytes wide slide over windows of fixed length. The
strongest response of each filter feeds a softmax over the languages. A text is
cut into windows without gaps, and its answer is the mean over all of them,
weighted by their bytes.

The network is fitted on the driver on a bounded sample: windows of at most
``docs_per_language`` labelled texts per language. Prediction runs in the tasks.
A text that is null or has no letter gets ``und`` with score 0. So does every
text when nothing is labelled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_WINDOWS = 4
UNDETERMINED = "und"


def windows(data: bytes) -> np.ndarray:
    """All windows of a text as rows of bytes; the last one is padded with zeros."""
    n = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


class ByteNetwork:
    def __init__(self, classes: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.classes = classes
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(classes))).astype(np.float32)
        self.bias = np.zeros(len(classes), np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross entropy; gradients reach the bytes where each filter responded most."""
        rng = np.random.default_rng(0)
        weights = [*self.filters, self.out, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = x[order[at:at + batch]]
                pooled, where = [], []
                for table, width in zip(self.filters, WIDTHS):
                    n = WINDOW - width + 1
                    response = sum(table[k][rows[:, k:k + n]] for k in range(width))
                    where.append(response.argmax(1))
                    pooled.append(np.take_along_axis(response, where[-1][:, None], 1)[:, 0])
                hidden = np.maximum(np.hstack(pooled), 0)
                error = softmax(hidden @ self.out + self.bias)
                error[np.arange(len(rows)), y[order[at:at + batch]]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (hidden > 0)
                grads = []
                for i, (table, width) in enumerate(zip(self.filters, WIDTHS)):
                    grad, own = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(width):
                        np.add.at(grad[k], (np.take_along_axis(rows, where[i] + k, 1), np.arange(FILTERS)), own)
                    grads.append(grad)
                grads += [hidden.T @ error, error.sum(0)]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def pairs(self) -> list[np.ndarray]:
        """Responses to two bytes at once: half the lookups when predicting."""
        two, three, four = self.filters
        both = lambda a, b: (a[:, None] + b[None]).reshape(65536, FILTERS)
        return [both(two[0], two[1]), both(three[0], three[1]), three[2], both(four[0], four[1]), both(four[2], four[3])]

    def probabilities(self, x: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        two, three, last, four, rest = pairs
        x = x.astype(np.int32)
        couple = x[:, :-1] * 256 + x[:, 1:]
        pooled = [two[couple].max(1), (three[couple[:, :-1]] + last[x[:, 2:]]).max(1),
                  (four[couple[:, :-2]] + rest[couple[:, 2:]]).max(1)]
        return softmax(np.maximum(np.hstack(pooled), 0) @ self.out + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def labelled_windows(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """(lang, data): a few windows, evenly spread, of a sample of each language's texts chosen by hash."""
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("lang", F.lit(b"").alias("data")).limit(0)
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, docs_per_language / n))))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1e6

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                own = windows(text.as_py().encode())
                for k in np.unique(np.linspace(0, len(own) - 1, SAMPLE_WINDOWS).astype(int)):
                    langs.append(lang)
                    found.append(own[k].tobytes())
            yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "data": pa.array(found, pa.binary())})

    return labelled.where(draw < share[F.col("lang")]).select("lang", "text").mapInArrow(run, "lang string, data binary")


def train(labelled: DataFrame, docs_per_language: int = 800) -> ByteNetwork | None:
    rows = sorted((r.lang, bytes(r.data)) for r in labelled_windows(labelled, docs_per_language).collect())
    if not rows:
        return None
    classes = sorted({lang for lang, _ in rows})
    network = ByteNetwork(classes)
    index = {lang: i for i, lang in enumerate(classes)}
    network.fit(np.frombuffer(b"".join(d for _, d in rows), np.uint8).reshape(-1, WINDOW),
                np.array([index[lang] for lang, _ in rows]))
    return network


def predict(text: str | None, network: ByteNetwork | None, pairs: list[np.ndarray], step: int = 256) -> tuple[str, float]:
    """The language of a whole text and its mean probability."""
    if network is None or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = text.encode()
    own = windows(data)
    sizes = np.full(len(own), WINDOW, np.float64)
    sizes[-1] = len(data) - WINDOW * (len(own) - 1)
    total = np.zeros(len(network.classes))
    for at in range(0, len(own), step):
        total += sizes[at:at + step] @ network.probabilities(own[at:at + step], pairs)
    best = int(total.argmax())
    return network.classes[best], min(1.0, float(total[best] / len(data)))


def with_language(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred`` and ``score``; learns from ``labelled`` (doc_id, text, lang)."""
    network = train(labelled)
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = network.pairs() if network else []
        for batch in batches:
            found = [predict(t.as_py(), network, pairs) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*keep, "lang_pred", "score"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, f"{schema}lang_pred string, score double")
