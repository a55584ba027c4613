"""What the queries return, stated in plain DuckDB SQL without regard to scale. The tests hold the jobs to it."""

from importlib.resources import files
from string import Template


def load_sql(name: str, **replaced_tables: str) -> str:
    """The SQL in ``<name>.sql``, over views named after the tables. ``${other}`` stands for another file's.

    ``order_facts="upsert_orders"`` makes it read the result of that statement in place of the table.
    """
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    text = template.substitute(
        {other: f"(\n{load_sql(other)})" for other in template.get_identifiers()}
    )
    for table, other in replaced_tables.items():
        text = text.replace(f"FROM {table}", f"FROM (\n{load_sql(other)})")
    return text
