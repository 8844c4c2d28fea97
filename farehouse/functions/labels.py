"""Report labels and SQL identifier quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def month_label(timestamp: str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return expr(f"substring_index(string(date({timestamp})), '-', 2)")


def orphan_status(count: str) -> Column:
    """Return ``OK`` for no orphans, or an alert like ``ALERTA — 1,234 huérfanos``."""
    alert = f"concat('ALERTA — ', format_number({count}, 0), ' huérfanos')"
    return expr(f"if({count} = 0, 'OK', {alert})")
