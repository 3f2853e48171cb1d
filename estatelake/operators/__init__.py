"""DataFrame-to-DataFrame table work; each ``*_sql.py`` beside a module states its results as DuckDB SQL."""
