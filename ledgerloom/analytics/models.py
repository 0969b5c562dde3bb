"""Models that predict a script transaction's failure probability and gas usage before execution.

Both are linear models over the same features: log-transformed transaction sizes and limits, and hashed tokens
for the script and the contracts it references. Feature hashing keeps model size independent of the contract count.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    log2,
    min_by,
    pmod,
    right,
    transform,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import (
    alias_columns,
    coalesce_empty_array,
    coalesce_zero,
)
from ledgerloom.functions.integers import unsigned
from ledgerloom.lookups.summaries import script_result_field
from ledgerloom.sources.history import TABLES, History
from ledgerloom.vocabulary import FINAL_STATUSES

NUM_HASH_FEATURES = 2**14
MAX_ITERATIONS = 25

_AMOUNT_FEATURES = ("script_gas_limit", "tip", "max_fee")
_COUNT_FEATURES = (
    "script_length",
    "data_length",
    "witnesses_count",
    "inputs_count",
    "outputs_count",
)
_INPUT_COUNT_FEATURES = ("contract_inputs", "predicate_inputs")
_NUMERIC_FEATURES = (*_AMOUNT_FEATURES, *_COUNT_FEATURES, *_INPUT_COUNT_FEATURES)


def held_out() -> Column:
    """Return a filter for the 25% of transactions in the test set. Ids are hashes, so the sample is unbiased."""
    return right("tx_id", lit(1)).isin("0", "1", "2", "3")


def _get_script_transactions(history: History) -> DataFrame:
    """Return deduplicated script transactions, with the script and its data reduced to a script hash and lengths."""
    script_cols = alias_columns(
        script_hash=xxhash64("script"),
        script_length=length("script"),
        data_length=length("script_data"),
    )
    enriched = history.stored_typed("transactions", "script").select("*", *script_cols)
    return TABLES["transactions"].once(
        enriched, "status", "script_hash", *_AMOUNT_FEATURES, *_COUNT_FEATURES
    )


def _build_input_features(history: History) -> DataFrame:
    """Aggregate contract and predicate inputs per transaction. Hashing contracts into `slots` bounds the array size."""
    hash_bucket = when(
        isnotnull("contract_id"), pmod(xxhash64("contract_id"), lit(NUM_HASH_FEATURES))
    )
    enriched = history.stored("inputs").withColumns(
        {"slot": hash_bucket, "by_predicate": length("predicate") > len("0x")}
    )
    inputs = TABLES["inputs"].once(
        enriched.filter("slot IS NOT NULL OR by_predicate"), "slot", "by_predicate"
    )
    aggregates = alias_columns(
        contract_inputs=count("slot"),
        predicate_inputs=count_if("by_predicate"),
        first_slot=min_by("slot", when(isnotnull("slot"), col("input_index"))),
        slots=collect_set("slot"),
    )
    return inputs.groupBy("tx_id").agg(*aggregates)


def build_script_features(history: History) -> DataFrame:
    """Build pre-execution features for each script transaction, along with its `tx_id` and eventual `status`."""

    def build_token(name: str, *values: Column | str) -> Column:
        return concat_ws(":", lit(name), *values)

    gas_limit_bin = F.round(2 * log1p(unsigned("script_gas_limit")))
    tokens = concat(
        array(
            build_token("script", "script_hash"),
            build_token("first", "first_slot"),
            build_token("limit", gas_limit_bin, isnull("first_slot")),
            build_token(
                "limit per contract", gas_limit_bin, F.round(log2("contract_inputs"))
            ),
        ),
        transform(
            coalesce_empty_array("slots"), lambda slot: build_token("contract", slot)
        ),
    )
    numeric_features = {
        name: log1p(unsigned(coalesce_zero(name).cast("long")))
        for name in _NUMERIC_FEATURES
    }
    # Log-transformed amounts can reach 44, so rescale them to match the other features.
    numeric_features.update(
        {name: numeric_features[name] / 10 for name in _AMOUNT_FEATURES}
    )
    raw_features = _get_script_transactions(history).join(
        _build_input_features(history), "tx_id", "left"
    )
    return raw_features.select(
        "tx_id", "status", *alias_columns(tokens=tokens, **numeric_features)
    )


def build_failure_examples(history: History) -> DataFrame:
    """Return the features and `failed` label of each executed script transaction."""
    executed_txs = build_script_features(history).filter(
        col("status").isin(*FINAL_STATUSES)
    )
    return executed_txs.withColumn("failed", col("status") == "failed").drop("status")


def build_gas_examples(history: History) -> DataFrame:
    """Return the features and `gas_used` label of each successful script transaction."""
    results_by_tx = history.stored_typed("receipts", "script_result").groupBy("tx_id")
    gas_labels = results_by_tx.agg(
        script_result_field("gas_used").alias("gas_used")
    ).filter("gas_used > 0")
    return (
        build_script_features(history)
        .filter("status = 'success'")
        .join(gas_labels, "tx_id")
        .drop("status")
    )


def train_failure_model(examples: DataFrame, path: str) -> None:
    """Train on the output of `build_failure_examples` and save the model to `path`, which must not exist."""
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, standardization=False, maxIter=MAX_ITERATIONS
    )
    _fit_and_save_pipeline(
        estimator, examples.withColumn("label", col("failed").cast("double")), path
    )


def score_failures(features: DataFrame, path: str) -> DataFrame:
    """Add a `score` column with the failure probability predicted by the saved model."""
    predictions = PipelineModel.load(path).transform(features)
    return predictions.select(
        *features.columns, vector_to_array("probability")[1].alias("score")
    )


def train_gas_model(examples: DataFrame, path: str) -> None:
    """Train on the output of `build_gas_examples` and save the model to `path`, which must not exist.

    The label is log-transformed, so the loss measures relative error.
    """
    estimator = LinearRegression(
        solver="l-bfgs", regParam=0.002, standardization=False, maxIter=MAX_ITERATIONS
    )
    _fit_and_save_pipeline(
        estimator, examples.withColumn("label", log("gas_used")), path
    )


def predict_gas(features: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `predicted_gas`, clamped between 1 and the maximum representable gas amount."""
    clamped_gas = least(greatest(exp("prediction"), lit(1.0)), lit(float(2**64)))
    return (
        PipelineModel.load(path)
        .transform(features)
        .select(*features.columns, clamped_gas.alias("predicted_gas"))
    )


def _fit_and_save_pipeline(
    estimator: Estimator, train_df: DataFrame, path: str
) -> None:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="hashed",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"
    )
    Pipeline(stages=[hashing_tf, assembler, estimator]).fit(train_df).save(path)
