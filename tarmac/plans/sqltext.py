"""Helpers that spell the conforming rules in DuckDB SQL, for the reference SQL kept beside jobs."""

# Unicode White_Space as a regular expression class: tab to carriage return, next line and every
# space, line and paragraph separator.
WS_CLASS = r"[\t-\r\x{85}\p{Z}]"


def n(x: str) -> str:
    """Trim outer Unicode white space and upper-case."""
    return f"upper(regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'))"


def key(code: str, name: str) -> str:
    """Airline business key from raw code and name."""
    return f"coalesce(nullif({n(code)}, ''), regexp_replace({n(name)}, '[^A-Z0-9]', '', 'g'))"


def year(period: str) -> str:
    return f"({period} // 100)::BIGINT"


def month(period: str) -> str:
    return f"({period} % 100)::BIGINT"


def month_index(period: str) -> str:
    return f"(({period} // 100) * 12 + {period} % 100 - 1)"


def transit(code: str) -> str:
    return f"coalesce({n(code)} = 'THRU / TRANSIT', false)"


def pax(count: str = "passenger_count", code: str = "activity_type_code") -> str:
    """Passenger count, null as 0 and 0 on transit lines."""
    return f"(CASE WHEN {transit(code)} THEN 0 ELSE coalesce({count}, 0) END)"


def div(a: str, b: str) -> str:
    """a / b as a double, null when b is 0 or null."""
    return f"({a})::DOUBLE / nullif(({b})::DOUBLE, 0)"
