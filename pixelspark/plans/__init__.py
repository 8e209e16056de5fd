"""End-to-end jobs. Each is a function ``(spark, data, ...)`` that returns its main result as a DataFrame.

``data`` is the input table directory or a `Layout`. Jobs that save models or reports take an output directory,
``out``, which defaults to a new directory under ``spark.checkpoint.dir``.

Jobs expressible in plain SQL have a DuckDB reference query in ``sql/<job>.sql``, and the tests compare both results.
"""

from importlib import resources
from string import Template


def load_sql(name: str) -> str:
    """Load a job's SQL query, replacing each ``$part`` placeholder with the shared fragment ``sql/_part.sql``."""
    return expand_sql_fragments(
        (resources.files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_fragments(sql: str) -> str:
    template = Template(sql)
    return template.substitute(
        {name: load_sql(f"_{name}").strip() for name in template.get_identifiers()}
    )
