"""Fitting class-balanced, regularised logistic regressions with MLlib."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Hashable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from seatwise.errors import MissingClassError
from seatwise.functions.aggregates import total
from seatwise.functions.logic import flag
from seatwise.model.churn_model import ChurnModel
from seatwise.model.scaling import Scaling
from seatwise.model.split import TEST_FOLD, Split, balanced_class_weights, draw_split
from seatwise.session import checkpointed, map_concurrently, create_literal_df
from seatwise.settings import ModelRules

CELLS_PER_TASK = 50_000

# MLlib's default tolerance stops early enough to change some probabilities in the third decimal. This value
# converges to the limit of double precision, where the optimiser may log a failed line search as it stops.
_TOLERANCE = 1e-12
_ANCHOR_DISTANCE = 1e12


@dataclass(frozen=True)
class AggregatedSamples:
    """Accounts aggregated to one row per ``group``, ``label`` and feature combination, with the count in ``n``.

    Features are stored with two decimals, so the number of distinct rows levels off as accounts are added.
    Scaling, each optimiser iteration and evaluation read these rows instead of the accounts. Using the
    counts as weights gives the same results.
    """

    table: DataFrame
    features: Sequence[str]
    tallies: Sequence[Row]

    @classmethod
    def of(
        cls,
        accounts: DataFrame,
        features: Sequence[str],
        label: str = "is_churned",
        group: Column | None = None,
        amounts: Sequence[str] = (),
    ) -> AggregatedSamples:
        """Aggregate accounts in one pass, summing the ``amounts`` columns. ``group`` must have low cardinality."""
        group = lit(0) if group is None else group
        keys = ["group", "label", *features]
        aggregated = (
            accounts.withColumns({"group": group, "label": col(label)})
            .groupBy(keys)
            .agg(
                count("*").alias("n"),
                *[total(name).alias(f"total_{name}") for name in amounts],
            )
        )
        table = checkpointed(aggregated)
        counts = (
            table.groupBy("group", "label")
            .agg(F.sum("n").alias("n"), count("*").alias("cells"))
            .collect()
        )
        return cls(
            repartition_deterministically(
                table, keys, sum(row.cells for row in counts)
            ),
            features,
            counts,
        )

    @property
    def groups(self) -> set[Hashable]:
        return {row.group for row in self.tallies}

    @property
    def class_sizes(self) -> Counter[int]:
        """The number of accounts with each label."""
        sizes: Counter[int] = Counter()
        for row in self.tallies:
            sizes[row.label] += row.n
        return sizes

    @property
    def has_both_classes(self) -> bool:
        return self.class_sizes.keys() == {0, 1}

    def only(self, *groups: Hashable) -> AggregatedSamples:
        """Return the samples in the given groups."""
        counts = [row for row in self.tallies if row.group in groups]
        return replace(
            self,
            table=self.table.filter(col("group").isin(list(groups))),
            tallies=counts,
        )

    def without(self, *groups: Hashable) -> AggregatedSamples:
        """Return the samples excluding the given groups."""
        return self.only(*self.groups.difference(groups))

    def scaling(self) -> Scaling:
        return Scaling.measure(self.table, self.features, col("n"))

    def fit(
        self, scaling: Scaling, rules: ModelRules, balanced: bool = True
    ) -> ChurnModel:
        """Minimise ``C * sum(weight * log loss) + |coefficients|^2 / 2`` on the scaled features and an intercept.

        If ``balanced``, both classes get equal total weight; otherwise all accounts are weighted equally.
        In both cases the weights sum to the number of accounts, which MLlib uses to normalise the loss.
        """
        sizes = self.class_sizes
        if not self.has_both_classes:
            raise MissingClassError(
                f"The churn model needs both classes, but has {sizes[0]} retained and {sizes[1]} churned training rows"
            )
        weights = (
            balanced_class_weights(sizes) if balanced else dict.fromkeys(sizes, 1.0)
        )
        row_weight = col("n") * when(col("label") == 1, weights[1]).otherwise(
            weights[0]
        )
        scaled_features = array(*map(scaling.standardized, scaling.features))
        train_df = (
            self.table.select(
                "label", row_weight.alias("weight"), scaled_features.alias("features")
            )
            .unionByName(
                _build_anchor_row(self.table.sparkSession, scaling, rules.c_value)
            )
            .coalesce(_get_num_partitions(sum(row.cells for row in self.tallies)))
            .withColumn("features", array_to_vector(col("features")))
        )
        lr_model = LogisticRegression(
            weightCol="weight",
            family="binomial",
            regParam=1 / (rules.c_value * sizes.total()),
            standardization=False,
            maxIter=rules.max_iterations,
            tol=_TOLERANCE,
        ).fit(train_df)
        coefficients = dict(
            zip(scaling.features, lr_model.coefficients.toArray().tolist())
        )
        return ChurnModel(scaling, coefficients, lr_model.intercept)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Partition and sort a materialised DataFrame by its unique keys, independently of the cluster configuration.

    MLlib's summation order and random sampling depend on row position, so reproducible fits need a fixed layout.
    """
    if _get_num_partitions(n_rows) == 1:
        return df.coalesce(1).sortWithinPartitions(*keys)
    return checkpointed(
        df.repartition(_get_num_partitions(n_rows), *keys).sortWithinPartitions(*keys)
    )


def _get_num_partitions(n_rows: int) -> int:
    """Return a partition count that amortises task overhead, since each optimiser iteration is a separate job."""
    return n_rows // CELLS_PER_TASK + 1


def _build_anchor_row(
    spark: SparkSession, scaling: Scaling, c_value: float
) -> DataFrame:
    """Build a synthetic outlier with negligible weight that stabilises the fit for near-zero-variance features.

    Such features arise when an extreme value outside the training rows dominates the scaling. MLlib divides
    each feature by its standard deviation in the training data, which would inflate the penalty until the
    optimiser stalls or stops at incorrect coefficients. This row adds roughly the regularisation strength
    to each variance, while its loss is too small to shift the minimum.
    """
    feature_values = [
        _ANCHOR_DISTANCE if scaling.deviations[name] else 0.0
        for name in scaling.features
    ]
    anchor_row = (0, 4 / (c_value * _ANCHOR_DISTANCE**2), feature_values)
    return create_literal_df(
        spark, [anchor_row], "label int, weight double, features array<double>"
    )


@dataclass(frozen=True)
class Trained:
    """A fitted churn model with the accounts, split, aggregated samples and rules used to train it."""

    accounts: DataFrame
    split: Split
    cells: AggregatedSamples
    model: ChurnModel
    rules: ModelRules

    def predictions(self) -> DataFrame:
        """Return all accounts with ``is_test``, the unrounded ``probability`` and the 0/1 ``prediction``."""
        return self._predicted(
            self.accounts.withColumn("is_test", self.split.is_test())
        )

    def held_out(self) -> DataFrame:
        """Return the test set predictions as aggregated rows of ``n`` accounts each."""
        return self._predicted(
            self.cells.only(TEST_FOLD).table.withColumnRenamed("label", "is_churned")
        )

    def _predicted(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn("probability", self.model.probability())
        return scored.withColumn(
            "prediction", flag(col("probability") > self.rules.churn_above)
        )


def fit_scaling(samples: AggregatedSamples, rules: ModelRules) -> Scaling:
    """Fit the scaling on samples grouped by fold, excluding the test set if ``scale_on_training_rows`` is set."""
    return (
        samples.without(TEST_FOLD) if rules.scale_on_training_rows else samples
    ).scaling()


def train(
    health: DataFrame,
    rules: ModelRules = ModelRules(),
    split: Split | None = None,
    fitted: ChurnModel | None = None,
) -> Trained:
    """Train the churn model, reusing an existing ``split`` of the same accounts if provided.

    The features are read once, so ``health`` may be a lazy plan: computing the split needs only ids and
    labels, which Spark reads from the account table without scanning the feeds. Pass ``fitted`` to reuse
    a model previously trained on the same accounts and rules instead of refitting.
    """
    split = split or draw_split(health, rules)
    samples = AggregatedSamples.of(
        health, rules.features, group=split.fold(), amounts=["mrr"]
    )
    model = fitted or samples.without(TEST_FOLD).fit(fit_scaling(samples, rules), rules)
    return Trained(health, split, samples, model, rules)


def fit_per_group(
    health: DataFrame, column: str, values: Collection[str], rules: ModelRules
) -> DataFrame:
    """Fit one model for each listed value of ``column`` that has both classes, and return the coefficients.

    Features are scaled over all accounts so that coefficients are comparable across groups.
    """
    samples = AggregatedSamples.of(
        health, rules.features, group=when(col(column).isin(list(values)), col(column))
    )
    spark = health.sparkSession
    scaling = samples.scaling()
    groups = [value for value in values if samples.only(value).has_both_classes]
    models = map_concurrently(
        spark, lambda group: samples.only(group).fit(scaling, rules), groups
    )
    rows = []
    for group, model in zip(groups, models):
        sizes = samples.only(group).class_sizes
        rows += [
            (group, term, sizes.total(), sizes[1], coefficient)
            for term, coefficient in model.terms.items()
        ]
    schema = f"{column} string, term string, n_accounts bigint, n_churned bigint, coefficient double"
    return create_literal_df(spark, rows, schema)
