"""Plain DuckDB statements of what the queries return, one file per query. The tests compare both."""

from importlib.resources import files

_SHARED_VIEWS_NAME = "shared_views"


def list_statement_names() -> list[str]:
    """The queries that have a statement."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_VIEWS_NAME)


def load_statement(name: str) -> str:
    """The self-contained SQL of a query, over views that are named after the input tables."""
    shared, query = (
        files(__name__).joinpath(f"{part}.sql").read_text("utf-8")
        for part in (_SHARED_VIEWS_NAME, name)
    )
    return f"{shared}\nSELECT * FROM (\n{query})"
