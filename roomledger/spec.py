"""The column spec: how each raw feed column is typed and named.

The spec is a small, fixed table (one row per feed column) that drives every
projection of the load. It is read once on the driver; it is configuration,
not data, and its size does not grow with the feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions import convert

RULES = ("int", "decimal", "coord", "date", "flag", "brace", "bracket", "text")
NUMBER_RULES = ("int", "decimal")

SPARK_TYPES = {"int": "int", "double": "double", "date": "date", "boolean": "boolean", "string": "string"}


@dataclass(frozen=True)
class ColumnRule:
    position: int
    raw_name: str
    rule: str
    output_name: str
    output_type: str

    @property
    def converted(self) -> bool:
        return self.rule != "text"


@dataclass(frozen=True)
class ColumnSpec:
    """Ordered column rules; position order is the output column order."""

    rules: tuple[ColumnRule, ...]

    def __post_init__(self):
        for r in self.rules:
            if r.rule not in RULES:
                raise ValueError(f"column {r.raw_name}: unknown rule {r.rule!r}")
        names = [r.output_name for r in self.rules]
        if len(set(names)) != len(names):
            raise ValueError("output names of the column spec must be unique")

    def __iter__(self):
        return iter(self.rules)

    def __len__(self):
        return len(self.rules)

    @property
    def raw_names(self) -> list[str]:
        return [r.raw_name for r in self.rules]

    @property
    def output_names(self) -> list[str]:
        return [r.output_name for r in self.rules]

    def by_rule(self, *rules: str) -> list[ColumnRule]:
        return [r for r in self.rules if r.rule in rules]

    def by_raw(self, raw_name: str) -> ColumnRule:
        for r in self.rules:
            if r.raw_name == raw_name:
                return r
        raise KeyError(raw_name)

    def by_output(self, output_name: str) -> ColumnRule:
        for r in self.rules:
            if r.output_name == output_name:
                return r
        raise KeyError(output_name)

    def typed_expr(self, rule: ColumnRule, source: Column | str | None = None, on_error: str = "fail") -> Column:
        """Typed column for ``rule``, named by its output name.

        ``source`` is the raw value: by default the raw column of that name; a
        string is taken as Spark SQL text, a ``Column`` as an expression.
        """
        out_type = SPARK_TYPES[rule.output_type]
        if isinstance(source, Column):
            out = convert.convert(rule.rule, source, rule.raw_name, on_error)
            return out.cast(out_type).alias(rule.output_name)
        src = "`" + rule.raw_name.replace("`", "``") + "`" if source is None else source
        text = convert.convert_sql(rule.rule, src, rule.raw_name, on_error)
        return F.expr(f"CAST({text} AS {out_type})").alias(rule.output_name)

    def ddl(self) -> str:
        """Schema of the typed table as a DDL string."""
        return ", ".join(f"`{r.output_name}` {SPARK_TYPES[r.output_type]}" for r in self.rules)


def spec_from_rows(rows) -> ColumnSpec:
    """Build a spec from rows with position, raw_name, rule, output_name and output_type."""
    rules = sorted(
        (
            ColumnRule(
                int(r["position"]), str(r["raw_name"]), str(r["rule"]),
                str(r["output_name"]), str(r["output_type"]),
            )
            for r in rows
        ),
        key=lambda r: r.position,
    )
    return ColumnSpec(tuple(rules))


def load_spec(column_rules: DataFrame) -> ColumnSpec:
    """Read the column rules table (a fixed, small table) into a spec on the driver."""
    rows = column_rules.select("position", "raw_name", "rule", "output_name", "output_type").collect()
    return spec_from_rows([r.asDict() for r in rows])
