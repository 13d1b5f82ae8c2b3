"""Field rules written as SQL text, for reference queries run by an independent SQL engine.

They restate the parsing rules of ``citygrid.functions.fields`` in portable SQL,
so a query can be checked against a plain SQL version of itself.
"""

DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(col: str) -> str:
    """Trim, drop one pair of surrounding double quotes, trim again."""
    t = f"trim({col})"
    return (
        f"trim(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
        f"THEN substr({t}, 2, length({t}) - 2) ELSE {t} END)"
    )


def dec(expr: str) -> str:
    """A finite decimal value of text, else NULL."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def integer(expr: str, sql_type: str = "BIGINT") -> str:
    t = f"trim({expr})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END)"


def haversine(lon1: str, lat1: str, lon2: str, lat2: str, radius: float = 3956.0) -> str:
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"({2 * radius} * asin(sqrt(CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END)))"


def period(col: str) -> str:
    return f"regexp_extract({col}, '([0-9]{{4}}-[0-9]{{2}})', 1)"
