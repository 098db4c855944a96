"""Model bundle persistence, either in a dedicated directory or as rows of weights in two registry tables.

`model_terms` has columns (bundle, component, term, weight) and `bundle_features` has (bundle, slot, feature).
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.models.bundle import Bundle, Model
from formcast.models.groves import TreeGroupStore
from formcast.models.linear import Calibrator, LinearModel
from formcast.models.voting import TreeModel
from formcast.session import run_concurrently
from formcast.sources.folders import read_text, write_text
from formcast.sources.tables import create_summary_table

BUNDLE_PARTS = ("models", "calibrator", "feature_cols")

# Weights are embedded in the query plan, so an oversized registry must not be collected to the driver.
MAX_REGISTRY_ROWS = 1_000_000

_MANIFEST = "bundle.json"
_CALIBRATOR = "calibrator"
_INTERCEPT = "intercept"
_LINEAR = "linear"


def tree_group_dir(bundle_path: str) -> str:
    """Return a bundle's tree group directory. Trees fitted directly into it need not be copied on save."""
    return f"{bundle_path}/groves"


def save_model_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Save the bundle to a directory, replacing any existing bundle.

    Trees stored elsewhere are copied to new subdirectories without being loaded. The manifest is written last, so
    the previous bundle stays loadable until this one is complete. The directory can be moved as a whole.
    """
    store = TreeGroupStore(spark, tree_group_dir(path))
    manifest = {
        "models": {
            name: _save_model(model, store) for name, model in bundle.models.items()
        },
        "calibrator": asdict(bundle.calibrator),
        "feature_cols": list(bundle.feature_cols),
    }
    write_text(spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=1))


def load_model_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle. If a part is missing, raise a KeyError that lists the parts found.

    Only the manifest is read, which holds tree sizes, depths and importances. Tree groups load lazily for scoring.
    """
    store = TreeGroupStore(spark, tree_group_dir(path))
    manifest = json.loads(read_text(spark, f"{path}/{_MANIFEST}") or "{}")
    _require_parts(manifest, f"the bundle at {path}")
    models = {
        name: _load_model(entry, store) for name, entry in manifest["models"].items()
    }
    return Bundle(
        models, Calibrator(**manifest["calibrator"]), manifest["feature_cols"]
    )


def describe_bundle(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Return one row per base model with its size and, for tree models, its top feature. No trees are loaded."""
    rows = []
    for name, model in bundle.models.items():
        if isinstance(model, LinearModel):
            rows.append((name, _LINEAR, len(model.weights), *[None] * 5))
        else:
            sizes = len(model.groves), sum(model.sizes), model.n_nodes, model.depth
            top_feature = max(sorted(model.importances), key=model.importances.get)
            rows.append((name, model.kind, len(model.importances), *sizes, top_feature))
    sizes = "n_features int, n_groves int, n_trees int, n_nodes bigint, depth int"
    return create_summary_table(
        spark, rows, f"model string, kind string, {sizes}, top_feature string"
    )


def load_registered_bundle(
    terms_df: DataFrame, features_df: DataFrame, name: str
) -> Bundle:
    """Load one bundle from the registry. If a part is missing, raise a KeyError that lists the parts found."""
    bundle_filter = F.col("bundle") == name
    parts = _load_registered_parts(
        terms_df.filter(bundle_filter), features_df.filter(bundle_filter)
    ).get(name, {})
    _require_parts(parts, f"bundle {name}")
    return Bundle(**parts)


def load_registered_models(terms_df: DataFrame, name: str) -> Bundle:
    """Load only a bundle's models and calibrator. Weights are keyed by feature name, so this is enough for scoring."""
    parts = _load_registered_parts(terms_df.filter(F.col("bundle") == name)).get(
        name, {}
    )
    _require_parts(parts, f"bundle {name}", ("models", "calibrator"))
    return Bundle(**parts)


def load_registered_features(features_df: DataFrame, name: str) -> list[str]:
    """Load only a bundle's feature names, in their saved order."""
    parts = _load_registered_parts(features_df.filter(F.col("bundle") == name)).get(
        name, {}
    )
    _require_parts(parts, f"bundle {name}", ("feature_cols",))
    return parts["feature_cols"]


def load_complete_bundles(
    terms_df: DataFrame, features_df: DataFrame
) -> dict[str, Bundle]:
    """Load every bundle in the registry that has all of its parts."""
    return {
        name: Bundle(**parts)
        for name, parts in _load_registered_parts(terms_df, features_df).items()
        if all(parts.values())
    }


def check_bundles(terms_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Report which parts each bundle in the registry has, and whether it can be loaded."""
    listed_df = features_df.select(
        "bundle", F.col("feature").alias("term"), F.lit(True).alias("is_listed")
    ).distinct()
    df = terms_df.join(listed_df, ["bundle", "term"], "left").unionByName(
        features_df, allowMissingColumns=True
    )
    is_model_term = F.col("component") != _CALIBRATOR
    is_unlisted = (
        is_model_term & (F.col("term") != _INTERCEPT) & F.col("is_listed").isNull()
    )
    counts_df = df.groupBy("bundle").agg(
        F.count_distinct(F.when(is_model_term, F.col("component"))).alias("n_models"),
        F.count("slot").alias("n_features"),
        F.count_distinct(F.when(is_unlisted, F.col("term"))).alias("n_unlisted"),
        F.count_if(~is_model_term).alias("n_calibrator_terms"),
    )
    count_cols = ("n_models", "n_calibrator_terms", "n_features")
    found = F.concat_ws(
        ",",
        *[
            F.when(F.col(column) > 0, part)
            for column, part in zip(count_cols, BUNDLE_PARTS)
        ],
    )
    return counts_df.withColumns(
        {"found": found, "loadable": F.least(*count_cols) > 0}
    ).drop("n_calibrator_terms")


def _require_parts(
    parts: Mapping, description: str, required: Sequence[str] = BUNDLE_PARTS
) -> None:
    found = [part for part in required if parts.get(part)]
    if len(found) < len(required):
        raise KeyError(
            f"{description} needs {', '.join(required)}; found: {', '.join(found) or 'nothing'}"
        )


def _load_registered_parts(*tables: DataFrame) -> dict[str, dict]:
    registry = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    registry = registry.withColumns(
        dict.fromkeys(
            {"slot", "component", "term"} - set(registry.columns), F.lit(None)
        )
    )
    rows = registry.coalesce(1).take(MAX_REGISTRY_ROWS + 1)
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError(
            f"cannot load more than {MAX_REGISTRY_ROWS} registry rows at once; choose fewer bundles"
        )
    weights = defaultdict(lambda: defaultdict(dict))
    bundles = defaultdict(
        lambda: {"models": {}, "calibrator": None, "feature_cols": []}
    )
    for row in sorted(
        rows,
        key=lambda row: (
            row.bundle,
            row.slot or 0,
            row.component or "",
            row.term or "",
        ),
    ):
        if row.component is None:
            bundles[row.bundle]["feature_cols"].append(row.feature)
        else:
            weights[row.bundle][row.component][row.term] = row.weight
    for name, components in weights.items():
        for component, term_weights in components.items():
            intercept = term_weights.pop(_INTERCEPT, 0.0)
            if component == _CALIBRATOR:
                bundles[name]["calibrator"] = Calibrator(
                    term_weights.get("p_raw", 0.0), intercept
                )
            else:
                bundles[name]["models"][component] = LinearModel(
                    intercept, term_weights
                )
    return dict(bundles)


def _save_model(model: Model, store: TreeGroupStore) -> dict:
    if isinstance(model, LinearModel):
        return {
            "kind": _LINEAR,
            "intercept": model.intercept,
            "weights": dict(model.weights),
        }
    specs = run_concurrently(
        store.spark, [partial(store.adopt, tree_group) for tree_group in model.groves]
    )
    return {
        "kind": model.kind,
        "groves": specs,
        "importances": list(model.importances.items()),
    }


def _load_model(entry: Mapping, store: TreeGroupStore) -> Model:
    if entry["kind"] == _LINEAR:
        return LinearModel(entry["intercept"], entry["weights"])
    return TreeModel(
        [store.handle(spec) for spec in entry["groves"]], dict(entry["importances"])
    )
