"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

Features are densities of insulting words, how near they stand to the second
person, capitals, punctuation, and words disguised with digits or symbols. Insults
come from a short fixed list in four languages and from words that the labelled
texts show to be typical, also of a language with few labels. Trees are trained on a bounded sample of labelled rows
(``max_labels``), calibration on other rows of it.

A null or empty text has all features 0 and is scored like any other. Repeated rows
are scored alike; repeated labelled rows count as often as they occur.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barflow.session import new_work_dir

INSULTS = frozenset("""
    idiot idiots moron morons imbecile stupid dumb dumbass fool fools loser losers clown clowns trash garbage scum filth
    filthy vermin parasite worthless useless pathetic disgusting disgrace ugly creep jerk bastard bitch asshole pig
    coward liar degenerate freak retard shit crap fuck fucking hate kill
    dumm dummkopf blöd blödmann trottel versager abschaum arschloch widerlich wertlos erbärmlich dreck schwein hurensohn
    idiote imbécile stupide crétin connard connasse ordure minable dégoûtant salaud pourriture déchet merde
    idiota estúpido estúpida imbécil basura escoria patético inútil asqueroso perdedor payaso mierda cabrón pendejo
""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes
""".split())
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?<![^\s])[^\W_]*[^\W\d_][0-9@$*!][^\s]*[^\W\d_][^\s]*")
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
NEAR = 5
NAMES = ["hits", "hit_density", "kinds", "near_you", "learned", "learned_kinds", "learned_density", "disguised", "disguised_hits",
         "capitals", "exclaims", "punctuation", "length"]


def features(text: str | None, learned: frozenset[str] = frozenset()) -> list[float]:
    """The values of :data:`NAMES` for a whole text."""
    if not text:
        return [0.0] * len(NAMES)
    words = WORD.findall(text.lower())
    n = max(1, len(words))
    found = INSULTS.intersection(words)
    hits = [i for i, w in enumerate(words) if w in found] if found else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    typical = learned.intersection(words)
    n_typical = sum(w in typical for w in words) if typical else 0
    disguised = DISGUISED.findall(text) if any(c in text for c in "0134578@$*!") else []
    plain = ["".join(WORD.findall(w.lower().translate(DISGUISE))) for w in disguised]
    letters = sum(map(len, words))
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    other = len(text) - letters - text.count(" ")
    return [float(v) for v in (
        len(hits), len(hits) / n, len(found), near, n_typical, len(typical), n_typical / n, len(disguised) / n,
        sum(w in INSULTS or w in learned for w in plain), capitals / max(1, letters), text.count("!") / n, other / n,
        math.log1p(n))]


def with_features(rows: DataFrame, learned: frozenset[str]) -> DataFrame:
    """The column ``row``, a struct with a ``text``, and the features of that text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py(), learned) for t in batch["row"].field("text")]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.list_(pa.float64()))], ["row", "features"])

    schema = StructType([rows.schema["row"], StructField("features", ArrayType(DoubleType()))])
    return rows.select("row").mapInArrow(run, schema)


def typical_words(labelled: DataFrame, min_share: float = 0.015, min_docs: int = 5, lift: float = 10) -> frozenset[str]:
    """Words in at least ``min_share`` of the toxic texts and ``lift`` times as common there as in the others.

    At most ``longest text's words / min_share`` can qualify; in practice there are a few hundred.
    """
    n = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return frozenset()
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    toxic = F.sum(F.col("toxic").cast("long"))
    counts = words.groupBy("word").agg(toxic.alias("toxic"), (F.count("*") - toxic).alias("clean"))
    chosen = counts.where((F.length("word") > 2) & (F.col("toxic") >= max(min_docs, min_share * n[1]))
                          & (F.col("toxic") / n[1] >= lift * (F.col("clean") + 1) / n[0]))
    return frozenset(r.word for r in chosen.select("word").collect())


def scored(docs: DataFrame, labelled: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1; nulls are ignored).
    If it knows only one class, or no rows, that class (0 for none) is the score of all.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "toxicity")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    known = labelled.where("toxic in (0, 1)").select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text"))
    # The rows with the smallest hashes, found by a threshold: no sort, and no texts moved.
    n = known.count()
    if n > max_labels:
        known = known.where(F.pmod(order, F.lit(1_000_000)) < int(1e6 * max_labels / n))
    learned = typical_words(known.where(F.pmod(order, F.lit(5)) != 0))
    (with_features(known.select(F.struct("doc_id", "toxic", "text").alias("row")), learned)
     .select("row.doc_id", "row.toxic", "features").write.parquet(path))
    rows = (spark.read.parquet(path).coalesce(4)
            .select(F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"),
                    (F.pmod(order, F.lit(5)) == 0).alias("calibrates")).cache())
    classes = {(r.label, r.calibrates) for r in rows.select("label", "calibrates").distinct().collect()}
    found = with_features(docs.select(F.struct(*docs.columns).alias("row")), learned)
    if len({label for label, _ in classes}) < 2:
        score = F.lit(max((label for label, _ in classes), default=0.0))
        return found.select("row", score.alias("score"), score.cast("int").alias("predicted"))
    both = len(classes) == 4
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1, maxBins=32,
                          cacheNodeIds=False).fit(rows.where(~F.col("calibrates")) if both else rows)
    raw = vector_to_array("probability")[1].alias("raw")
    held = trees.transform(rows.where("calibrates") if both else rows).select("label", raw)
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)
    rows.unpersist()
    found = trees.transform(found.withColumn("features", array_to_vector("features"))).select("row", raw)
    return steps.transform(found).select("row", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def with_toxicity(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with ``score`` and ``predicted``; see :func:`scored`."""
    found = scored(docs.select(*dict.fromkeys([*keep, "text"])), labelled)
    return found.select(*(F.col("row")[c].alias(c) for c in keep), "score", "predicted")


def without_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic."""
    return scored(docs, labelled).where("predicted = 0").select("row.*")
