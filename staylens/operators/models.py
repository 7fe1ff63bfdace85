"""Models learned from earlier snapshots and applied to the latest one.

Both models train on lines dated before the latest snapshot date and score
every line of the latest snapshot, so the evaluation is a true hold-out.

Price
    A hierarchical target encoding of log price: the listing's own most
    recent training price when it has one, else the mean log price of the
    same host and title in the same neighborhood and room type (re-posted
    units), of the sub-neighborhood and room type, of the neighborhood and
    room type, of the room type, and finally of all training lines.  Every
    level is a grouped aggregate joined back by key, so the model trains and
    scores as ordinary Spark shuffles.

Room type
    Multinomial naive Bayes over the words of the listing title (Spark ML:
    tokenizer, hashed term counts, naive Bayes), predicting one of the exact
    room_type texts seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import non_empty, price_int_or_null
from staylens.operators.clusters import name_key
from staylens.operators.joins import join_small, materialize

# Columns the models read: computed once, then read as Parquet by every pass.
MODEL_COLUMNS = (
    "source_file", "line_no", "snapshot_date", "id", "name", "host_id",
    "neighborhood", "sub_neighborhood", "room_type", "price",
)


def latest_snapshot_date(dated: DataFrame):
    """The latest snapshot date among the lines (a single value)."""
    return dated.agg(F.max("snapshot_date")).first()[0]


def split_by_latest(dated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training lines (before the latest snapshot) and scored lines (the latest snapshot)."""
    latest = latest_snapshot_date(dated)
    if latest is None:
        return dated.limit(0), dated.limit(0)
    return dated.where(F.col("snapshot_date") < F.lit(latest)), dated.where(
        F.col("snapshot_date") == F.lit(latest)
    )


PRICE_LEVELS: tuple[tuple[str, ...], ...] = (
    ("host_id", "title_key", "neighborhood", "room_type"),
    ("neighborhood", "sub_neighborhood", "room_type"),
    ("neighborhood", "room_type"),
    ("room_type",),
)


def predict_listing_price(dated: DataFrame) -> DataFrame:
    """Predicted price of every latest-snapshot line: (source_file, line_no, predicted_price)."""
    train, scored = split_by_latest(materialize(dated.select(*MODEL_COLUMNS)))
    price = price_int_or_null("price")
    train = train.withColumn("title_key", name_key(F.col("name"))).where(price > 0).withColumn(
        "log_price", F.log(price.cast("double"))
    )
    scored = scored.withColumn("title_key", name_key(F.col("name")))

    own = train.where(non_empty("id")).groupBy(F.col("id")).agg(
        F.max_by("log_price", F.struct("snapshot_date", "source_file", "line_no")).alias("own")
    )
    out = scored.join(own, "id", "left")
    guesses = [F.col("own")]
    for i, level in enumerate(PRICE_LEVELS):
        col = f"level{i}"
        means = train.groupBy(*level).agg(F.avg("log_price").alias(col))
        # All levels but the first have few combinations, so the scored lines needn't be shuffled for them.
        out = join_small(out, means, list(level), "left") if i else out.join(means, list(level), "left")
        guesses.append(F.col(col))
    # A single value: the mean log price of all training lines.
    overall = train.agg(F.avg("log_price")).first()[0]
    if overall is None and not scored.isEmpty():
        raise ValueError("no earlier snapshot holds a line with a price, so there is nothing to predict from")
    guesses.append(F.lit(overall).cast("double"))
    prediction = F.exp(F.coalesce(*guesses))
    return out.select("source_file", "line_no", prediction.alias("predicted_price"))


def title_features(num_features: int = 1 << 18) -> list:
    """Stages turning a title into hashed counts of its words and word pairs."""
    return [
        SQLTransformer(statement="SELECT *, coalesce(name, '') AS title FROM __THIS__"),
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
    ]


def impute_room_type_from_name(dated: DataFrame) -> DataFrame:
    """Predicted room type of every latest-snapshot line, from its title alone."""
    train, scored = split_by_latest(materialize(dated.select("source_file", "line_no", "snapshot_date", "name", "room_type")))
    train = train.where(non_empty("room_type")).select("name", "room_type")
    indexer = StringIndexer(inputCol="room_type", outputCol="label").fit(train)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5)
    model = Pipeline(stages=title_features() + [bayes]).fit(indexer.transform(train))
    labels = IndexToString(inputCol="prediction", outputCol="predicted_room_type", labels=indexer.labels)
    predicted = labels.transform(model.transform(scored.select("source_file", "line_no", "name")))
    return predicted.select("source_file", "line_no", "predicted_room_type")
