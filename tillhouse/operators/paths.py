"""Match fixed-length path patterns over the graph tables using a chain of joins.

For example, customers who viewed a product and bought it:

    Path.at("customer", "Customer").along("PURCHASED", "variant").along("OF_PRODUCT", "product")
        .against("VIEWED", "customer")

Pattern variables bind to vertex keys or edge properties, and a repeated variable must have the same value.
Paths are counted rather than enumerated: after each step, matches are grouped by the variables still
needed. This avoids a cross product of two hub vertices' edges, unless the caller keeps both outer endpoints.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.graph import EDGE_ENDPOINTS, VERTEX_KEYS
from tillhouse.operators.relational import join_summary

# Maps a vertex label or an edge type to its table.
Graph = Callable[[str], DataFrame]
Condition = Column | str


class _Step(NamedTuple):
    """A filtered table scan, with a mapping from pattern variables to source columns."""

    table: str
    condition: Condition
    columns: Mapping[str, str]


@dataclass(frozen=True)
class Path:
    """A path pattern, built from its start vertex. Each condition refers to the columns of one vertex or edge."""

    end: str
    labels: Mapping[str, str]
    steps: tuple[_Step, ...] = ()
    absent: tuple["Path", ...] = ()

    @classmethod
    def at(cls, name: str, label: str) -> "Path":
        if label not in VERTEX_KEYS:
            raise ValueError(f"{label} is none of the labels {', '.join(VERTEX_KEYS)}")
        return cls(name, {name: label})

    def where(self, condition: Condition) -> "Path":
        """Filter the path's current end vertex."""
        label = self.labels[self.end]
        return replace(
            self,
            steps=(
                *self.steps,
                _Step(label, condition, {self.end: VERTEX_KEYS[label]}),
            ),
        )

    def along(
        self, edge_type: str, name: str, where: Condition = "true", **properties: str
    ) -> "Path":
        """Traverse an edge to its target. A keyword such as order_id="order" binds an edge property to a variable."""
        return self._walk(edge_type, 1, name, where, properties)

    def against(
        self, edge_type: str, name: str, where: Condition = "true", **properties: str
    ) -> "Path":
        """Traverse an edge in reverse, to its source."""
        return self._walk(edge_type, -1, name, where, properties)

    def unless(self, other: "Path") -> "Path":
        """Exclude matches that also match `other`, using an anti join on their shared variables."""
        if not self.names & other.names:
            raise ValueError(
                "A path that must be absent has to share a name with the one that it narrows"
            )
        return replace(self, absent=(*self.absent, other))

    @property
    def names(self) -> set[str]:
        return {self.end, *(name for step in self.steps for name in step.columns)}

    def _walk(
        self,
        edge_type: str,
        direction: int,
        name: str,
        where: Condition,
        properties: dict[str, str],
    ) -> "Path":
        if edge_type not in EDGE_ENDPOINTS:
            raise ValueError(
                f"{edge_type} is none of the edge types {', '.join(EDGE_ENDPOINTS)}"
            )
        from_label, to_label = EDGE_ENDPOINTS[edge_type][:2][::direction]
        if (from_label, to_label) != (
            self.labels[self.end],
            self.labels.get(name, to_label),
        ):
            raise ValueError(
                f"{edge_type} leads from a {from_label} to a {to_label} here, not from {self.end} to {name}"
            )
        columns = {self.end: VERTEX_KEYS[from_label], name: VERTEX_KEYS[to_label]}
        step = _Step(
            edge_type,
            where,
            columns | {variable: column for column, variable in properties.items()},
        )
        return replace(
            self,
            end=name,
            labels={**self.labels, name: to_label},
            steps=(*self.steps, step),
        )


def count_paths(graph: Graph, path: Path, by: Sequence[str]) -> DataFrame:
    """Count the pattern's matches as `n_paths`, grouped by the variables in `by`.

    A match selects one edge per step, so parallel edges are counted separately. Vertex tables are
    read only where the pattern filters on them; otherwise an edge's endpoints are assumed to exist.
    """
    if unknown_vars := set(by) - path.names:
        raise ValueError(f"The path has no name {', '.join(sorted(unknown_vars))}")
    result_vars = {
        *by,
        *(
            name
            for excluded_path in path.absent
            for name in excluded_path.names & path.names
        ),
    }
    steps, path_counts = list(path.steps or path.where("true").steps), None
    while steps:
        step = steps.pop(0)
        required_vars = result_vars.union(*(later_step.columns for later_step in steps))
        df = graph(step.table).where(step.condition)
        df = df.select(
            *(col(column).alias(name) for name, column in step.columns.items())
        )
        df = (df.distinct() if step.table in VERTEX_KEYS else df).withColumn(
            "n_paths", lit(1)
        )
        if path_counts is not None:
            join_keys = [name for name in step.columns if name in path_counts.columns]
            step_counts = _sum_path_counts(
                df, required_vars.union(join_keys)
            ).withColumnRenamed("n_paths", "n_choices")
            df = join_summary(step_counts, path_counts, join_keys).withColumn(
                "n_paths", expr("bigint(n_paths) * n_choices")
            )
        path_counts = _sum_path_counts(df, required_vars)
    for excluded_path in path.absent:
        join_keys = sorted(excluded_path.names & path.names)
        path_counts = path_counts.join(
            count_paths(graph, excluded_path, join_keys), join_keys, "anti"
        )
    return path_counts.groupBy(*by).agg(expr("coalesce(sum(n_paths), 0) AS n_paths"))


def _sum_path_counts(df: DataFrame, required_vars: Collection[str]) -> DataFrame:
    group_cols = [name for name in df.columns if name in required_vars]
    return (
        df
        if len(group_cols) + 1 == len(df.columns)
        else df.groupBy(*group_cols).agg(F.sum("n_paths").alias("n_paths"))
    )
