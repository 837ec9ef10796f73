"""A screening run over one table or up to three named datasets, with its shared aggregates.

Every statistic of the report is derived from a few shared tables, each built by one pass over
the rows:

* ``stacked``: the datasets stacked with a ``dataset`` column, numeric columns as double;
* ``vc``: value counts per (dataset, feature, value) with all, labelled and positive rows;
* the profile moments (one wide aggregation) and the text distinct counts;
* the correlation co-moments (one wide aggregation over labelled train rows).

With ``reuse=True`` (a full report) the shared tables are checkpointed into the session's
``spark.checkpoint.dir`` once, so later tables read them instead of the raw rows and a lost
executor never forces a recomputation from the source. Everything else is lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.config import ChiMergeConfig, ScreenConfig
from featurescreen.functions.columns import as_double, col, is_numeric, label_ok, numeric_columns
from featurescreen.operators import binning, correlation, density, evaluation, profile, selection, tags
from featurescreen.operators.counts import value_counts
from featurescreen.operators.split import split_membership, split_without_id
from featurescreen.operators.validate import check_labels
from featurescreen.sources.sinks import shared_root
from featurescreen.sources.tables import InputError, check_named


class Screen:
    """Lazily computed screening tables for one input and one configuration."""

    def __init__(
        self,
        spark: SparkSession,
        table: DataFrame | None = None,
        datasets: dict[str, DataFrame] | None = None,
        cfg: ScreenConfig = ScreenConfig(),
        reuse: bool = False,
        chimerge: ChiMergeConfig = ChiMergeConfig(),
    ):
        self.spark = spark
        self.cfg = cfg
        self.reuse = reuse
        self.chimerge_cfg = chimerge
        if datasets is not None:
            check_named(datasets)
            self.named = True
            self.raw = dict(datasets)
            self.base = datasets["train"]
        elif table is not None:
            self.named = False
            self.base = table
            self.raw = {"train": table}
        else:
            raise InputError("give a table or named datasets")
        if cfg.target not in self.base.columns:
            raise InputError(f"label column '{cfg.target}' not found")
        if cfg.id_col and cfg.id_col not in self.base.columns:
            raise InputError(f"id column '{cfg.id_col}' not found")
        self.columns = [c for c in self.base.columns if c != cfg.id_col]
        self.features = numeric_columns(self.base, exclude=[cfg.id_col, cfg.target])
        self.text = [c for c in self.columns if c != cfg.target and not is_numeric(self.base.schema[c].dataType)]
        self.train_numeric = numeric_columns(self.base, exclude=[cfg.id_col])
        if self.named:
            for name, df in self.raw.items():
                missing = [c for c in self.train_numeric if c not in df.columns]
                if missing:
                    raise InputError(f"dataset '{name}' lacks train's numeric columns: {missing}")

    # ----- shared inputs -------------------------------------------------------------------

    def keep(self, df: DataFrame, always: bool = False) -> DataFrame:
        """Materialise a shared table once in the checkpoint folder, which also cuts its lineage."""
        if not (self.reuse or always):
            return df
        shared_root(self.spark)
        return df.checkpoint(eager=True)

    def local(self, df: DataFrame) -> DataFrame:
        """A result bounded by the schema (a row per column, feature or bin) as a small local table,
        so every later plan starts from it instead of re-running its lineage."""
        return self.spark.createDataFrame(df.collect(), df.schema)

    @cached_property
    def membership(self) -> DataFrame | None:
        """Input rows with their split side, when a split is asked for on a single table."""
        if self.named or not self.cfg.split:
            return None
        if not self.cfg.id_col:
            return split_without_id(self.base, self.cfg.target, self.cfg.test_size, self.cfg.seed)
        return split_membership(self.base, self.cfg.id_col, self.cfg.target, self.cfg.test_size, self.cfg.seed)

    @property
    def dataset_names(self) -> list[str]:
        if self.named:
            return list(self.raw)
        return ["train", "test"] if self.cfg.split else ["train"]

    @property
    def profile_datasets(self) -> list[str]:
        """Profiles describe the table before any split, or train alone for named datasets."""
        return ["train"] if self.named else self.dataset_names

    def _numeric_select(self, df: DataFrame, dataset: F.Column) -> DataFrame:
        out = [dataset.alias("dataset")]
        if self.cfg.id_col:
            out.append(col(self.cfg.id_col).alias(self.cfg.id_col))
        out += [as_double(df, c).alias(c) for c in self.train_numeric]
        return df.select(*out)

    @cached_property
    def stacked(self) -> DataFrame:
        """All datasets as (dataset, id, train's numeric columns as double with NaN as NULL)."""
        if self.membership is not None:
            return self._numeric_select(self.membership, F.col("dataset"))
        parts = [self._numeric_select(df, F.lit(name)) for name, df in self.raw.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def vc(self) -> DataFrame:
        """Value counts of every numeric column (label included) per dataset."""
        cols = self.features + [self.cfg.target]
        # Read by bins, profiles, tags and densities alike, so it is built once per run.
        return self.keep(value_counts(self.stacked, cols, self.cfg.target, by=["dataset"]), always=True)

    @cached_property
    def profile_vc(self) -> DataFrame:
        """Value counts over the profiled rows (all rows before a split, or train)."""
        v = self.vc.where(F.col("dataset").isin(self.profile_datasets))
        if len(self.profile_datasets) == 1:
            return v.drop("dataset")
        return v.groupBy("feature", "value").agg(
            F.sum("n").alias("n"), F.sum("n_lab").alias("n_lab"), F.sum("n_pos").alias("n_pos")
        )

    @cached_property
    def feature_vc(self) -> DataFrame:
        return self.vc.where(F.col("feature") != self.cfg.target)

    @cached_property
    def train_vc(self) -> DataFrame:
        return self.feature_vc.where(F.col("dataset") == "train").drop("dataset")

    @cached_property
    def label_totals(self) -> tuple[int, int]:
        """(labelled rows, positives) of train: two numbers."""
        r = (
            self.stacked.where(F.col("dataset") == "train")
            .agg(
                F.count_if(label_ok(col(self.cfg.target))).alias("n"),
                F.count_if(col(self.cfg.target) == 1).alias("b"),
            )
            .first()
        )
        return int(r["n"]), int(r["b"])

    def check_labels(self) -> None:
        check_labels(self.base, self.cfg.target)

    # ----- overview ------------------------------------------------------------------------

    @cached_property
    def profile(self) -> DataFrame:
        """Column profile without quartiles: roles, kinds, missing shares and distinct counts."""
        base = self.base if not self.named else self.raw["train"]
        p = profile.column_profile(
            base, self.columns, self.profile_vc, self.cfg.continuous_min_unique, with_quartiles=False
        )
        return self.local(p)

    @cached_property
    def facts(self) -> DataFrame:
        """What selection asks of each column, without counting values: numeric, constant, share missing."""
        return self.local(profile.column_facts(self.base, self.columns))

    def column_profile(self) -> DataFrame:
        """The full profile, exact quartiles included: only these are missing in the shared one."""
        p = self.profile.drop("q25", "median", "q75").join(profile.quartile_columns(self.profile_vc), "feature", "left")
        return p.select(*profile.PROFILE_COLUMNS)

    def column_kinds(self) -> DataFrame:
        return self.profile.select("feature", "kind", "n_unique")

    def constant_columns(self) -> DataFrame:
        return self.facts.where(F.col("feature").isin(self.features) & (F.col("n_unique") == 1)).select("feature", F.col("low").alias("value"))

    def high_missing_columns(self) -> DataFrame:
        return self.facts.where(F.col("missing_rate") >= F.lit(self.cfg.empty_threshold)).select(
            "feature", "missing_rate"
        )

    def target_distribution(self) -> DataFrame:
        return profile.target_distribution(self.base, self.cfg.target)

    def dataset_summary(self) -> DataFrame:
        t = col(self.cfg.target)
        n_cols = len(self.train_numeric)
        return (
            self.stacked.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(t == 1).alias("n_pos"))
            .select(
                "dataset",
                "n_rows",
                F.lit(n_cols).cast("int").alias("n_cols"),
                "n_pos",
                F.try_divide(F.col("n_pos").cast("double"), F.col("n_rows").cast("double")).alias("base_rate"),
            )
        )

    # ----- tags and distributions ----------------------------------------------------------

    def tag_effect(self) -> DataFrame:
        return tags.tag_effect(self._profile_train_vc(), self.cfg.fill_value, self.cfg.tag_max_values)

    def _profile_train_vc(self) -> DataFrame:
        """Feature value counts over the rows the overview describes (before a split)."""
        return self.profile_vc.where(F.col("feature") != self.cfg.target)

    def tag_effect_summary(self) -> DataFrame:
        v = self._profile_train_vc()
        tot = v.where(F.col("feature") == self.features[0]).agg(
            F.sum("n_lab").alias("n"), F.sum("n_pos").alias("b")
        ).first() if self.features else None
        n_lab = int(tot["n"] or 0) if tot else 0
        n_pos = int(tot["b"] or 0) if tot else 0
        return tags.tag_summary(v, self.cfg.fill_value, self.cfg.tag_max_values, n_lab, n_pos)

    def continuous_features(self) -> list[str]:
        return [
            r["feature"]
            for r in self.profile.where(
                F.col("is_numeric") & (F.col("kind") == "continuous") & F.col("feature").isin(self.features)
            ).select("feature").collect()
        ]

    def class_density(self) -> DataFrame:
        return density.class_density(
            self._profile_train_vc(), self.continuous_features(), self.cfg.density_cells, self.cfg.density_points
        )

    # ----- bins and WOE --------------------------------------------------------------------

    @cached_property
    def cuts(self) -> DataFrame:
        if self.cfg.binning == "chimerge":
            c = binning.chimerge_cuts(self.train_vc, self.features, self.cfg.fill_value, self.chimerge_cfg)
        else:
            c = binning.equal_freq_cuts(self.train_vc, self.features, self.cfg.nbins, self.cfg.fill_value)
        return self.local(c)

    @cached_property
    def woe(self) -> DataFrame:
        return self.keep(binning.woe_table(self.feature_vc, self.cuts, self.cfg.fill_value))

    @cached_property
    def iv(self) -> DataFrame:
        """Train IV of every numeric feature on the configured bins."""
        base = binning.information_value(self.woe.where(F.col("dataset") == "train"))
        feats = self.spark.createDataFrame([(f,) for f in self.features], "feature string")
        iv = feats.join(base, "feature", "left").select(
            "feature", F.coalesce("iv", F.lit(0.0)).alias("iv"),
            F.coalesce("iv_text", F.lit("0.000")).alias("iv_text"),
        )
        return self.local(iv)

    def iv_per_dataset(self) -> DataFrame:
        """(dataset, feature, n, n_pos, iv, train_rank) for every dataset."""
        per = self.woe.groupBy("dataset", "feature").agg(
            F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos"), F.sum("bin_iv").alias("iv")
        )
        ranks = binning.rank_binned_features(self.woe, self.dataset_names).select(
            "feature", F.col("rank").alias("train_rank")
        )
        return per.join(F.broadcast(ranks), "feature").select(
            "dataset", "feature", F.col("n").cast("long"), F.col("n_pos").cast("long"), "iv", "train_rank"
        )

    def bin_comparison(self) -> DataFrame:
        """Rows, share and positive rate of every bin in every dataset, empty ones included, with train's rank."""
        binned = self.woe.select("dataset", "feature", "bin", "n", "n_pos")
        ranks = binning.rank_binned_features(self.woe, self.dataset_names).select("feature", "rank")
        # Every feature covers all labelled rows of a dataset, so any one has its totals.
        totals = binned.where(F.col("feature") == self.features[0]).groupBy("dataset").agg(F.sum("n").alias("rows"), F.sum("n_pos").alias("positives"))
        names = F.explode(F.array(*map(F.lit, self.dataset_names))).alias("dataset")
        grid = binned.select("feature", "bin").distinct().select("feature", "bin", names)
        out = grid.join(binned, ["dataset", "feature", "bin"], "left").na.fill(0, ["n", "n_pos"]).join(totals, "dataset").join(ranks, "feature")
        rate = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
        return out.select("feature", "bin", "dataset", "rank", "n", "n_pos", rate("n", "rows").alias("share"), rate("n_pos", "n").alias("pos_rate"), rate("positives", "rows").alias("base_rate"))

    # ----- correlation and selection -------------------------------------------------------

    @cached_property
    def labelled_train(self) -> DataFrame:
        return self.stacked.where((F.col("dataset") == "train") & label_ok(col(self.cfg.target)))

    @cached_property
    def nonconstant_on_labelled(self) -> list[str]:
        single = {
            r["feature"]
            for r in self.train_vc.where(F.col("value").isNotNull() & (F.col("n_lab") > 0))
            .groupBy("feature")
            .agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") == 1)
            .collect()
        }
        return [f for f in self.features if f not in single]

    @cached_property
    def corr_all(self) -> DataFrame:
        """Pairwise-complete correlation of every pair of features over labelled train rows, computed
        once; a pair's value does not depend on which other features are considered."""
        return self.keep(correlation.correlation_pairs(self.labelled_train, self.features), always=True)

    def pairs_among(self, names: list[str]) -> DataFrame:
        return self.corr_all.where(F.col("feature_1").isin(names) & F.col("feature_2").isin(names))

    def correlation_matrix(self) -> DataFrame:
        return self.pairs_among(self.nonconstant_on_labelled)

    def high_corr_pairs(self) -> DataFrame:
        return correlation.high_corr_pairs(self.correlation_matrix(), self.cfg.corr_threshold)

    @cached_property
    def candidates(self) -> list[str]:
        rows = selection.candidate_features(self.facts, [self.cfg.target], self.cfg.empty_threshold).collect()
        return [r["feature"] for r in sorted(rows, key=lambda r: r["position"])]

    def candidate_features(self) -> DataFrame:
        return selection.candidate_features(self.facts, [self.cfg.target], self.cfg.empty_threshold)

    @cached_property
    def iv_map(self) -> dict[str, float]:
        return {r["feature"]: r["iv"] for r in self.iv.collect()}

    def iv_floor_filter(self) -> DataFrame:
        rows = [(f, self.iv_map.get(f)) for f in self.candidates if (self.iv_map.get(f) or 0.0) >= self.cfg.iv_threshold]
        return self.spark.createDataFrame(rows, "feature string, iv double")


    def correlation_prune(self) -> DataFrame:
        floor = self.iv_floor_filter()
        names = [r["feature"] for r in floor.collect()]
        return selection.correlation_prune(self.spark, floor, self.pairs_among(names), self.cfg.corr_threshold)

    def _empty_on_train(self) -> set[str]:
        n = self.label_totals[0]
        if n == 0:
            return set(self.candidates)
        miss = (
            self.train_vc.where(F.col("value").isNull())
            .groupBy("feature")
            .agg(F.sum("n_lab").alias("m"))
            .collect()
        )
        return {r["feature"] for r in miss if r["m"] / n >= self.cfg.empty_threshold}

    @cached_property
    def status(self) -> DataFrame:
        custom = self.cfg.select_method == "custom"
        empty = self._empty_on_train() if custom else None
        alive = [f for f in self.candidates if not (empty and f in empty)]
        alive = [f for f in alive if (self.iv_map.get(f) or 0.0) >= self.cfg.iv_threshold]
        pairs = self.pairs_among(alive)
        st = selection.statuses(
            self.spark, self.candidates, self.iv_map, pairs, self.cfg.iv_threshold, self.cfg.corr_threshold, empty
        )
        return self.keep(st)

    def select_features(self) -> DataFrame:
        return self.status

    @cached_property
    def ceiling(self) -> DataFrame:
        return selection.iv_ceiling(self.status, self.cfg.iv_upper)

    @cached_property
    def selected(self) -> list[str]:
        return sorted(r["feature"] for r in self.ceiling.where(F.col("status") == "kept").collect())

    @cached_property
    def ledger(self) -> DataFrame:
        ceiling = self.ceiling if self.cfg.iv_upper is not None else None
        return selection.ledger(
            self.profile, self.iv, self.status, ceiling, [self.cfg.target], self.cfg.empty_threshold
        ).select("feature", "dtype", "kind", "iv", "outcome")

    def drop_reasons(self) -> DataFrame:
        return self.ledger.where(F.col("outcome") != "kept").select("feature", F.col("outcome").alias("reason"))

    def selected_feature_stats(self) -> DataFrame:
        feats = self.selected
        lab = self.labelled_train
        n_values = lab.agg(*[F.count(col(f)).alias(f"_n{i}") for i, f in enumerate(feats)]) if feats else None
        if not feats:
            return self.spark.createDataFrame(
                [], "feature string, n_values bigint, iv double, corr_target double, max_abs_corr double"
            )
        counts = n_values.select(
            F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_n{i}").alias("n_values")) for i, f in enumerate(feats)]))
        )
        ct = correlation.correlation_with(lab, feats, self.cfg.target).withColumnRenamed("corr", "corr_target")
        pairs = self.pairs_among(feats)
        mx = pairs.groupBy("feature_1").agg(F.max(F.abs("corr")).alias("max_abs_corr")).withColumnRenamed(
            "feature_1", "feature"
        )
        return (
            counts.join(self.iv.select("feature", "iv"), "feature")
            .join(ct, "feature")
            .join(mx, "feature", "left")
            .select("feature", F.col("n_values").cast("long"), "iv", "corr_target", "max_abs_corr")
        )

    # ----- evaluation of a score column ----------------------------------------------------

    def score_counts(self, scored: DataFrame, score: str) -> DataFrame:
        return evaluation.score_counts(scored, score, self.cfg.target)
