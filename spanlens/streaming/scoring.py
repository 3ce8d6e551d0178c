"""Score records as they arrive with a condition model that was saved before.

The saved pipeline holds everything that a score needs: the values that replace missing or
incredible inputs, the fitted tree and the class names. A stream only loads it. The scored
table is a file sink, whose commit log makes each micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlens import presets
from spanlens.functions.labels import risk_label
from spanlens.operators.fits import class_number
from spanlens.plans.condition_models import model_rows
from spanlens.sources.feed import rename_inventory, type_inventory
from spanlens.storage import new_scratch_dir
from spanlens.streaming.feed_streams import FEED_FILES, distinct_records, read_feed_stream, run_until_caught_up

KEY = list(presets.STRUCTURE_KEY)
FEATURES = list(presets.MODEL_FEATURES)
COND = presets.CONDITION


def save_condition_model(rows: DataFrame, path: str, depth: int = 8) -> None:
    """Fit a tree on labelled rows and save it together with the means that fill gaps."""
    labels = list(presets.CONDITION_CLASSES)
    means = rows.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    filled = ", ".join(
        f"CASE WHEN abs({c}) < double('inf') AND {c} <= {presets.EXTREME_LIMIT!r} THEN double({c}) "
        f"ELSE double('{means[c]!r}') END AS filled_{c}"
        for c in FEATURES
    )
    fill = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    vectors = VectorAssembler(inputCols=[f"filled_{c}" for c in FEATURES], outputCol="features")
    known = rows.withColumn("label", class_number(COND, labels).cast("double")).where("label IS NOT NULL")
    tree = DecisionTreeClassifier(maxDepth=depth, seed=presets.SEED).fit(vectors.transform(fill.transform(known)))
    names = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=labels)
    PipelineModel([fill, vectors, tree, names]).save(path)


def _without_nan(column: str) -> Column:
    return F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))


def start_scoring(
    spark: SparkSession,
    feed_dir: str,
    model_path: str,
    table_path: str,
    checkpoint: str,
    file_glob: str = FEED_FILES,
    available_now: bool = True,
) -> StreamingQuery:
    """Append risk label and predicted condition of each new record to the table at `table_path`."""
    model = PipelineModel.load(model_path)
    records = rename_inventory(distinct_records(read_feed_stream(spark, feed_dir, file_glob)))
    typed = type_inventory(records.select("record_id", *KEY, *FEATURES))
    risk = risk_label(inputs={name: _without_nan(c) for name, c in presets.RISK_INPUTS.items()})
    scored = model.transform(typed).select("record_id", *KEY, risk.alias("Risk_Label"), "predicted_condition")
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def stream_score_arrivals(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Save a model of the training structures, score the feed as a stream with it, return the scored table."""
    work = work_dir or new_scratch_dir(spark, "stream-scores")
    save_condition_model(model_rows(spark, base_dir).where("NOT is_test"), f"{work}/model")
    run_until_caught_up(start_scoring(spark, base_dir, f"{work}/model", f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")
