"""Filtering URLs by explicit rules, and by path templates that are learnt per host from labelled pages. SQL only."""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    when,
)

from tillhouse.llm.corpus import compute_and_checkpoint, unpack_row
from tillhouse.operators.relational import join_summary
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_GRADES = ("{good}", "{fair}", "{poor}", "{bad}")
# A run of 16 or more hexadecimal digits and dashes, such as a UUID or a hash.
_IDENTIFIER_PATTERN = "[0-9a-fA-F][0-9a-fA-F-]{15,}"


@dataclass(frozen=True)
class TemplateSettings:
    """How branches are merged, and templates judged."""

    # A segment is variable if it has fewer URLs than this, like at least `min_variants` of its siblings.
    min_urls: int = 4
    min_variants: int = 8
    # Siblings with this many labels merge if their bad share is within `max_z` standard errors of their common one.
    min_labelled: int = 5
    max_z: float = 2.0
    # A template's bad share is smoothed with this many labels at its host's share, and rejected from `max_purity` on.
    prior_weight: float = 4.0
    max_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    label: str = "is_bad",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add to each `url` its `host`, `path`, fitting `rule`, `template`, `purity` and a `verdict`: allow or block.

    `rules` map "host/path" to a verdict. A rule fits its host and all subdomains if the URL's path
    starts with its own, and the longest that fits decides. Other URLs are blocked if their
    template's `purity`, its smoothed share of bad pages, reaches the limit. The boolean column `label`
    marks bad and good pages, and is null on the rest.

    A host's paths form a tree of segments. Numbers become {n} and identifiers {id}. Then, from the
    root down, many rare siblings become *, and siblings whose bad shares do not differ significantly
    become {good}, {fair}, {poor} or {bad}, by that share. The subtrees of merged siblings become one.

    A null URL, or one without "://", has an empty host and path, and is judged with the others of
    that kind. Repeated rows all count and all stay. Without labels everything is allowed but for the
    rules. Paths may have any depth, and an empty table gives an empty table. Other columns stay, but
    those with the name of an added one, such as `host`, are overwritten.
    """
    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        struct("*").alias("row"),
        col(label).cast("boolean").alias("is_bad"),
        translate(
            regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
        ).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    ).withColumn(
        "shape",
        regexp_replace(
            regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
        ),
    )

    templates = compute_and_checkpoint(
        pages.sparkSession,
        "templates",
        lambda: _with_purity(_learn_templates(parsed, settings), settings),
    )
    judged = parsed.join(templates, ["host", "shape"]).withColumn(
        "fitting", _match_longest_rule(rules or {})
    )
    learnt = when(col("purity") >= settings.max_purity, "block").otherwise("allow")
    return unpack_row(
        judged,
        host=col("host"),
        path=col("path"),
        rule=col("fitting.rule"),
        verdict=coalesce("fitting.verdict", learnt),
        template=col("template"),
        purity=col("purity"),
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """The `rule` and `verdict` for a row's host and path. Of equally long rules, that with the longer host wins."""
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError('A rule must map "host/path" to "allow" or "block"')
    choices = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        fits = concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
            f"/{path}"
        )
        choices.append(
            when(
                fits, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
            )
        )
    return coalesce(*choices)


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _learn_templates(parsed: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Each distinct `host` and `shape` with its counts, and the segments of its `template`.

    A round applies the highest merge on each path, so there are as many rounds as merges on one
    path, not as levels. Nodes exist only as counts, so no host or directory is ever gathered.
    """
    shapes = parsed.groupBy("host", "shape").agg(
        expr("count(*) AS n_urls"),
        expr("count(is_bad) AS n_labelled"),
        expr("count_if(is_bad) AS n_bad"),
    )
    shapes = shapes.withColumn("template", array_remove(split("shape", "/"), ""))
    while True:
        shapes = materialize(
            shapes.withColumn("leaf", monotonically_increasing_id()), "url-shapes"
        )
        merges, n_merges = materialize_with_aggregate(
            _find_shallowest_merges(shapes, settings), "url-merges", "count(*)"
        )
        if not n_merges:
            return shapes
        merged = "transform(template, (segment, depth) -> if(depth = merge.depth, merge.wildcard, segment))"
        shapes = (
            shapes.join(merges, "leaf", "left")
            .withColumn("template", expr(merged))
            .drop("merge")
        )


def _find_shallowest_merges(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """For each `leaf` with a segment to generalise, the `merge`: the `depth` of the first, and its `wildcard`."""
    steps = shapes.select("*", posexplode("template").alias("depth", "segment")).select(
        "leaf",
        "depth",
        "segment",
        expr("xxhash64(host, depth, slice(template, 1, depth)) AS parent"),
        *_COUNT_COLUMNS,
    )
    wildcard = f"""
        CASE WHEN segment IN {("*", *_GRADES)} THEN segment
             WHEN n_urls < {settings.min_urls} THEN '*'
             WHEN n_labelled >= {settings.min_labelled}
             THEN array{_GRADES}[int({len(_GRADES)} * n_bad / (n_labelled + 0.5))]
        END
    """
    branches = (
        steps.groupBy("parent", "segment")
        .agg(*_sums())
        .withColumn("wildcard", expr(wildcard))
    )
    pools = branches.groupBy("parent", "wildcard").agg(
        expr("count(*) AS n_branches"),
        expr("(sum(n_bad) + 1) / (sum(n_labelled) + 2) AS share"),
    )
    is_alike = f"abs(n_bad - n_labelled * share) <= {settings.max_z} * sqrt(n_labelled * share * (1 - share))"
    merging = (
        join_summary(branches, pools, ["parent", "wildcard"])
        .where("segment != wildcard")
        .where(
            f"if(wildcard = '*', n_branches >= {settings.min_variants}, n_branches > 1 AND {is_alike})"
        )
    )
    highest = F.min(struct("depth", "wildcard")).alias("merge")
    return steps.join(merging, ["parent", "segment"]).groupBy("leaf").agg(highest)


def _with_purity(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Per `host` and `shape`, the `template` as text and its `purity`. A host's own share is smoothed towards 0."""
    templates = shapes.groupBy("host", "template").agg(*_sums("template_"))
    hosts = shapes.groupBy("host").agg(*_sums("host_"))
    weight = f"{settings.prior_weight}D"
    prior = f"host_n_bad / (host_n_labelled + {weight})"
    return join_summary(
        join_summary(shapes, templates, ["host", "template"]), hosts, ["host"]
    ).selectExpr(
        "host",
        "shape",
        "'/' || array_join(template, '/') AS template",
        f"(template_n_bad + {weight} * {prior}) / (template_n_labelled + {weight}) AS purity",
    )
