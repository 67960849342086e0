"""SQL builders for the specifications in each package's ``specs`` module.

A specification defines a query's expected result in plain DuckDB SQL, referring to the input tables by name.
It favours clarity over performance, which makes it an independent reference for testing the Spark code.
"""

from textwrap import dedent, indent

MONEY = "DECIMAL(38,9)"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
WORD_BREAK_CHARS = WHITESPACE_CHARS + r"!-&(-/:-<>-@\[-_{-~"


def with_ctes(sql: str, **ctes: str) -> str:
    """Prepend common table expressions to a statement. Each CTE may reference those defined before it."""
    body = dedent(sql).strip()
    if not ctes:
        return body
    definitions = [
        f"{name} AS (\n{indent(dedent(query).strip(), '  ')}\n)"
        for name, query in ctes.items()
    ]
    return "WITH " + ", ".join(definitions) + "\n" + body


def trim(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def clean_label(expr: str) -> str:
    """Build SQL that trims and title-cases a string, returning null if it is blank."""
    tokens = f"regexp_extract_all(lower({trim(expr)}), '[^{WORD_BREAK_CHARS}]+|[{WORD_BREAK_CHARS}]')"
    return f"nullif(array_to_string([upper(word[1]) || word[2:] FOR word IN {tokens}], ''), '')"


def country_key(expr: str) -> str:
    """Build SQL that lowercases a string and keeps only the letters a to z."""
    return f"regexp_replace(lower({expr}), '[^a-z]', '', 'g')"


def name_key(expr: str) -> str:
    """Build SQL that lowercases a string and removes all whitespace."""
    return f"regexp_replace(lower({expr}), '[{WHITESPACE_CHARS}]', '', 'g')"


def to_money(expr: str) -> str:
    """Build SQL that casts a double to a 9-place decimal via its shortest string representation."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS {MONEY})"


def sum_or_zero(amount: str, condition: str = "true") -> str:
    """Build SQL for a filtered sum that returns 0 instead of null."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::{MONEY}"


def to_billionths(amount: str) -> str:
    """Build SQL that scales an amount to integer billionths, since DuckDB would divide decimals as doubles."""
    return f"replace(({amount})::{MONEY}::VARCHAR, '.', '')::HUGEINT"


def divide(amount: str, divisor: str) -> str:
    """Build SQL for a quotient rounded to 9 decimal places, with ties rounded away from zero."""
    return _divide_half_up(
        f"{to_billionths(amount)} * 1000000000", to_billionths(divisor)
    )


def multiply(amount: str, factor: str) -> str:
    """Build SQL for a product rounded to 9 decimal places, with ties rounded away from zero."""
    return _divide_half_up(
        f"{to_billionths(amount)} * {to_billionths(factor)}", "1000000000::HUGEINT"
    )


def _divide_half_up(numerator: str, denominator: str) -> str:
    billionths = f"sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0))"
    return f"(({billionths})::DECIMAL(38,0) * 0.000000001)::{MONEY}"
