"""URL filtering with explicit rules, falling back to a per-host tree of path templates when no rule matches.

The tree is built one path level at a time, for all hosts at once, from aggregated counts rather than pages. At each
node, numbers, identifiers and rare segments with many siblings become wildcards, unless a segment's labels differ
significantly. Branches with similar rates of bad URLs are merged to pool their counts. A node keeps splitting, with no
depth limit, while the URLs below it have mixed labels. A template is rejected if its smoothed fraction of bad URLs
is high.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.reuse import make_temp_column_name
from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.scratch import checkpoint, materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block `verdict` for a host and its subdomains, applied to all paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is 'allow' or 'block', not {self.verdict!r}"
            )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    depth: number of path levels that are always expanded. Below them, a node whose URLs are all bad, all clean or all
        unlabelled is pure and ends in the trailing wildcard `**`; any other node keeps splitting.
    fan_out: in a node with more children, those with under 1 / `fan_out` of its URLs become the wildcard `*`.
    max_gap, max_z: branches merge if their bad rates differ by at most `max_gap` and at most `max_z` standard errors.
        A segment that differs from a wildcard's pooled rate by more than both is excluded from it. Rare ones then
        share a wildcard with others in the same rate bucket, such as `*~90%`.
    smoothing: number of pseudo-counts, half of them bad, added to each template's label counts.
    min_purity: smoothed fraction of bad labels at or above which a template is rejected.
    """

    depth: int = 3
    fan_out: int = 32
    max_gap: float = 0.15
    max_z: float = 2.0
    smoothing: float = 2.0
    min_purity: float = 0.8


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`, or an empty string if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _find_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules take precedence on ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    )
    matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def _normalize_segment(segment: Column) -> Column:
    """Replace identifiers with `{id}` and numbers with `{n}`."""
    return F.regexp_replace(
        F.regexp_replace(segment, _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _differs_significantly(settings: TreeSettings) -> Column:
    """Test whether a row's bad rate differs significantly from that of its `pool`.

    Uses a likelihood-ratio test, which also holds for small samples. The threshold rises with the number of rows in
    the pool to correct for multiple comparisons.
    """
    rate = F.expr("try_divide(bad, labelled)")
    pooled_rate = F.expr("try_divide(pool.bad, pool.labelled)")
    proportions = (rate, pooled_rate), (1 - rate, 1 - pooled_rate)
    kl_terms = (
        F.coalesce(observed * F.ln(F.try_divide(observed, expected)), F.lit(0))
        for observed, expected in proportions
    )
    is_significant = 2 * F.col("labelled") * sum(
        kl_terms
    ) > settings.max_z**2 + 2 * F.ln("pool.rows")
    return ((F.abs(rate - pooled_rate) > settings.max_gap) & is_significant).eqNullSafe(
        True
    )


def _with_pooled_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Add a `pool` struct with the number of `rows` that share the same keys, and their summed counts."""
    pool = F.struct(
        F.count("*").alias("rows"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    df = materialize(df.drop("pool"))
    return skew_safe_join(df, df.groupBy(*keys).agg(pool.alias("pool")), keys)


def _generalize_segments(children: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add a `branch` column holding the wildcard that covers each `segment`, or else the segment itself."""
    node_keys = ["host", "template"]
    segment = F.col("segment")
    normalized = _with_pooled_counts(
        children.withColumn("form", _normalize_segment(segment)), *node_keys, "form"
    )
    normalized = materialize(
        normalized.withColumn(
            "form",
            F.when(_differs_significantly(settings), segment).otherwise(F.col("form")),
        )
    )
    form_counts = _with_pooled_counts(
        _sum_counts(normalized, *node_keys, "form"), *node_keys
    )
    is_rare = (F.col("pool.rows") > settings.fan_out) & (
        F.col("urls") * settings.fan_out < F.col("pool.urls")
    )
    form_counts = _with_pooled_counts(
        form_counts.withColumn("is_rare", is_rare), *node_keys, "is_rare"
    )
    wildcard = F.when(
        _differs_significantly(settings),
        F.expr("'*~' || 10 * (10 * bad div labelled) || '%'"),
    ).otherwise("*")
    branch = F.when(F.col("is_rare"), wildcard).otherwise(F.col("form")).alias("branch")
    return materialize(
        skew_safe_join(
            normalized,
            form_counts.select(*node_keys, "form", branch),
            [*node_keys, "form"],
        )
    )


def _merge_similar_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each branch to its merged `name`, such as `{de|en}`. A node has at most `fan_out + 12` branches.

    Siblings are sorted by bad rate, and each is merged into the previous cluster unless a two-proportion z-test or the
    rate difference separates it from that whole cluster. Unlabelled branches cannot be compared and are never merged.
    """

    def merge_or_append(clusters: Column, branch: Column) -> Column:
        last = F.try_element_at(clusters, F.lit(-1))
        bad_count = last.bad + branch.bad
        labelled_count = last.labelled + branch.labelled
        gap = F.try_divide(branch.bad, branch.labelled) - F.try_divide(
            last.bad, last.labelled
        )
        pooled_rate = F.try_divide(bad_count, labelled_count)
        variance = (
            pooled_rate
            * (1 - pooled_rate)
            * F.try_divide(
                labelled_count, last.labelled.cast("double") * branch.labelled
            )
        )
        is_similar = (gap <= settings.max_gap) & (
            gap * gap <= settings.max_z**2 * variance
        )
        names = F.concat(last.names, branch.names)
        merged = F.struct(
            names.alias("names"),
            bad_count.alias("bad"),
            labelled_count.alias("labelled"),
        )
        preceding = F.slice(clusters, 1, F.greatest(F.size(clusters) - 1, F.lit(0)))
        return F.when(is_similar, F.array_append(preceding, merged)).otherwise(
            F.array_append(clusters, branch)
        )

    branch_expr = "struct(try_divide(bad, labelled), struct(array(branch) AS names, bad, labelled) AS cluster)"
    siblings = branches.groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.expr(branch_expr))).cluster.alias("line")
    )
    clusters = siblings.select(
        "host",
        "template",
        F.explode(F.aggregate("line", F.slice("line", 1, 0), merge_or_append).names),
    )
    name_expr = "if(size(col) > 1, '{' || array_join(sort_array(col), '|') || '}', col[0]) AS name"
    return clusters.selectExpr("host", "template", "explode(col) AS branch", name_expr)


def _advance(leaves: DataFrame, names: Column, num_segments: Column) -> DataFrame:
    """Append `names` to each leaf's `template` and drop the first `num_segments` from the `rest` of its path."""
    template = F.concat_ws("/", "template", names)
    rest = F.slice("rest", num_segments + 1, F.size("rest"))
    return leaves.select(
        "host", "path", template.alias("template"), rest.alias("rest"), *_COUNT_COLUMNS
    )


def _extend_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each leaf's `template` with the branch that its next segment belongs to."""
    node_keys = ["host", "template"]
    leaves = leaves.withColumn("segment", F.get("rest", 0))
    children = _generalize_segments(
        _sum_counts(leaves.where("segment IS NOT NULL"), *node_keys, "segment"),
        settings,
    )
    merged = _merge_similar_branches(
        _sum_counts(children, *node_keys, "branch"), settings
    )
    branch_names = skew_safe_join(children, merged, [*node_keys, "branch"]).select(
        *node_keys, "segment", "name"
    )
    return _advance(
        skew_safe_join(leaves, branch_names, [*node_keys, "segment"], "left"),
        F.col("name"),
        F.lit(1),
    )


def _skip_common_segments(leaves: DataFrame) -> DataFrame:
    """Terminate pure nodes, and advance the others past the longest common prefix of their remaining paths.

    Passes are then only needed at branch points, however long the paths between them.
    """
    node_keys = ["host", "template"]
    is_mixed = F.expr(
        "sum(labelled) NOT IN (0, sum(urls)) OR sum(bad) NOT IN (0, sum(urls))"
    )
    # The common prefix of the first and last paths in sort order is shared by all paths between them.
    segment_matches = F.zip_with(
        F.min("rest"), F.max("rest"), lambda first, last: first.eqNullSafe(last)
    )
    prefix_length = (
        F.array_position(F.array_append(segment_matches, False), False).cast("int") - 1
    )
    nodes = leaves.groupBy(*node_keys).agg(
        F.when(is_mixed, prefix_length).alias("shared")
    )
    names = F.transform(
        F.expr("if(shared IS NULL, array('**'), slice(rest, 1, shared))"),
        _normalize_segment,
    )
    return _advance(
        skew_safe_join(leaves, nodes, node_keys),
        names,
        F.coalesce("shared", F.size("rest")),
    )


def _extend_until_pure(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend the templates until every path is fully consumed. Each pass processes only unfinished leaves."""
    is_finished = F.get("rest", 0).isNull()
    finished_dfs = []
    while not leaves.where(~is_finished).isEmpty():
        advanced_leaves = materialize(_skip_common_segments(leaves.where(~is_finished)))
        finished_dfs += [leaves.where(is_finished), advanced_leaves.where(is_finished)]
        leaves = materialize(
            _extend_templates(advanced_leaves.where(~is_finished), settings)
        )
    return union_all([*finished_dfs, leaves])


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a `template` and its `purity` for each distinct host and path, from rows of `host`, `path` and `is_bad`."""
    leaves = checkpoint(
        urls.groupBy("host", "path")
        .agg(
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        .withColumns(
            {
                "template": F.lit(""),
                "rest": F.regexp_extract_all("path", F.lit("/([^/]*)")),
            }
        )
    )
    max_depth = leaves.agg(F.max(F.size("rest"))).first()[0] or 0
    for _ in range(min(max_depth, settings.depth)):
        leaves = materialize(_extend_templates(leaves, settings))
    leaves = _extend_until_pure(leaves, settings)
    purity = (F.col("bad") + settings.smoothing / 2) / (
        F.col("labelled") + settings.smoothing
    )
    templates = _sum_counts(leaves, "host", "template").select(
        "host", "template", purity.alias("purity")
    )
    return skew_safe_join(leaves, templates, ["host", "template"]).select(
        "host", "path", "template", "purity"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    *,
    url_col: str = "url",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` (or null), the URL's `template` and `purity`, and the `verdict`.

    A matching rule takes precedence; otherwise a URL is blocked if its template is rejected. Training labels come from
    the rule verdicts, falling back to `is_bad`, which may be null. A URL that is null or has no `://` has an empty
    host and path. Duplicate rows are each counted and get identical results, and empty input gives empty output.
    """
    host = extract_host(F.col(url_col))
    path = extract_path(F.col(url_col))
    rule = _find_matching_rule(host, path, rules)
    label = F.coalesce(rule["verdict"] == "block", F.lit(is_bad).cast("boolean"))
    templates = learn_templates(
        pages.select(host, path, label).toDF("host", "path", "is_bad"), settings
    )

    join_key = make_temp_column_name(pages, "leaf")
    template_col = make_temp_column_name(pages, "learned")
    template_lookup = templates.select(
        F.concat("host", "path").alias(join_key),
        F.struct("template", "purity").alias(template_col),
    )
    template_verdict = F.when(
        F.col(template_col)["purity"] >= settings.min_purity, "block"
    ).otherwise("allow")
    output_columns = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "template": F.col(template_col)["template"],
        "purity": F.col(template_col)["purity"],
        "verdict": F.coalesce(rule["verdict"], template_verdict),
    }
    joined = pages.join(
        template_lookup, F.concat(host, path) == F.col(join_key), "left"
    )
    return joined.withColumns(output_columns).drop(join_key, template_col)
