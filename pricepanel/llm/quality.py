"""Document quality by co-training a text and a metadata classifier.

Few documents have a quality label. Two logistic models look at them from different
sides: one at the words and the make-up of the text, one at what is known about the
page (source, language, length, lines). In each round both judge all unlabelled
documents, and each hands judgements it is sure of to the other as labels. At
the end a small model, fitted on labelled documents that neither has seen, calibrates
the two views and combines them. Models learn from bounded samples; all documents are
scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.tables import read_table, saved, small_side

FOLDS = 5            # fold 0 is held out, fold 1 calibrates, the others teach
LABELLED = 20_000    # labelled documents to learn from, at most
POOL = 20_000        # sure judgements to learn from in a round, at most
ROUNDS = 3
SURE = 0.95          # a judgement handed over is at least this sure
WORD_BUCKETS = 4_096
FACT_BUCKETS = 256
VIEWS = ("content", "metadata")


def _share(pattern: str) -> Column:
    return F.regexp_count("_text", F.lit(pattern)) / F.greatest(F.length("_text"), F.lit(1))


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and the feature vectors ``content`` and ``metadata`` of every row.

    Rows of equal ``row_key`` have equal features.
    """
    words = F.split(F.lower("_text"), r"[\s\p{Punct}]+")
    facts = F.array(F.concat(F.lit("lang="), F.coalesce("lang", F.lit("?"))),
                    F.concat(F.lit("source="), F.coalesce("source", F.lit("?"))))
    shaped = (docs.withColumn("_text", F.coalesce("text", F.lit(""))).select("doc_id", "lang", "source", "_text")
              .select("doc_id", F.xxhash64("doc_id", "_text", "lang", "source").alias("row_key"), words.alias("words"), facts.alias("facts"),
                      _share("[A-Z]").alias("capitals"), _share(r"\p{Punct}").alias("marks"), _share("[0-9]").alias("digits"),
                      F.log1p(F.length("_text")).alias("size"), F.log1p(F.regexp_count("_text", F.lit("\n"))).alias("lines"))
              .withColumn("variety", F.size(F.array_distinct("words")) / F.size("words"))
              .withColumn("word_size", F.exp("size") / F.size("words")))
    hashed = HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_BUCKETS, binary=True).transform(shaped)
    hashed = HashingTF(inputCol="facts", outputCol="fact_marks", numFeatures=FACT_BUCKETS, binary=True).transform(hashed)
    content = VectorAssembler(inputCols=["word_counts", "capitals", "marks", "digits", "variety", "word_size"], outputCol="content")
    metadata = VectorAssembler(inputCols=["fact_marks", "size", "lines"], outputCol="metadata")
    return metadata.transform(content.transform(hashed)).select("doc_id", "row_key", *VIEWS)


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol="label", regParam=0.01, maxIter=25,
                              probabilityCol="p", rawPredictionCol="raw", predictionCol="guess").fit(rows)


def _with_chance(rows: DataFrame, model: LogisticRegressionModel, view: str) -> DataFrame:
    """``rows`` with the view's log-odds of good quality."""
    return model.transform(rows).withColumn(f"{view}_odds", vector_to_array("raw")[1]).drop("raw", "p", "guess")


def _sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """A fixed sample of about ``most`` rows, or all if there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def fold(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, content_score, metadata_score, score`` for every row of ``docs``.

    ``labels`` (``doc_id, quality``) covers some documents; of several labels of one
    document the lowest counts, and null labels or ids teach nothing. Scores are
    chances of good quality. Null texts, languages and sources are features like
    others. The documents to learn from (folds 2 and up) must be of both kinds; else
    every score is the mean label outside fold 0, or 0 without labels.
    """
    known = saved(labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
                  .agg((F.min("quality") > 0).cast("double").alias("label")).withColumn("fold", fold(F.col("doc_id"))),
                  "quality-labels")
    taught = known.where("fold > 0")
    chosen = saved(_sample(taught, LABELLED), "taught-documents")
    every = saved(_features(docs).join(small_side(known.select("doc_id", F.lit(True).alias("labelled"))), "doc_id", "left"),
                  "quality-features")
    rows = saved(every.drop("labelled").join(small_side(chosen), "doc_id"), "taught-features")
    seen = rows.where("fold > 1").select(*VIEWS, "label")
    if seen.select("label").distinct().count() < 2:
        mean = taught.agg(F.avg("label")).first()[0] or 0.0
        return docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                           *[F.lit(mean).alias(c) for c in ("content_score", "metadata_score", "score")])
    unseen = every.where("labelled is null").drop("labelled")

    lessons = {view: seen for view in VIEWS}
    for _ in range(ROUNDS):
        models = {view: _fit(lessons[view], view) for view in VIEWS}
        judged = unseen
        for view in VIEWS:
            judged = _with_chance(judged, models[view], view)
        judged = saved(judged.select("row_key", *[f"{view}_odds" for view in VIEWS]), "judgements")
        for teacher, pupil in (VIEWS, VIEWS[::-1]):
            odds = F.col(f"{teacher}_odds")
            sure = judged.where(F.abs(odds) >= F.log(F.lit(SURE / (1 - SURE)))).select(
                "row_key", (odds > 0).cast("double").alias("label"))
            handed = small_side(saved(_sample(sure, POOL, "row_key").dropDuplicates(["row_key"]), "sure-judgements"))
            lessons[pupil] = saved(seen.unionByName(unseen.join(handed, "row_key").select(*VIEWS, "label")), "lessons")
    models = {view: _fit(lessons[view], view) for view in VIEWS}

    def views(rows: DataFrame) -> DataFrame:
        for view in VIEWS:
            rows = _with_chance(rows, models[view], view)
        return VectorAssembler(inputCols=[f"{v}_odds" for v in VIEWS], outputCol="both").transform(rows.drop(*VIEWS))

    calibration = rows.where("fold = 1")
    if calibration.select("label").distinct().count() < 2:
        calibration = seen
    both = _fit(views(calibration), "both")
    scored = _with_chance(views(every), both, "both")
    chance = {c: 1 / (1 + F.exp(-F.col(f"{c}_odds"))) for c in (*VIEWS, "both")}
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), chance["content"].alias("content_score"),
                         chance["metadata"].alias("metadata_score"), chance["both"].alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of good quality of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
