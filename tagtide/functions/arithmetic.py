"""Parsing of arithmetic expressions over metrics.

Expressions come from users and saved tables, so they are never passed to Spark SQL, where they
could call arbitrary functions. Only operands, numbers, ``+ - * /``, unary signs and parentheses
are allowed.
"""

import ast
import operator
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, positive, try_divide

from tagtide.functions.numbers import UNSIGNED_DECIMAL

_TOKEN = re.compile(rf"({UNSIGNED_DECIMAL})|([-+*/()])|(\w+|\S)")

_OPERATIONS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: try_divide,
    ast.UAdd: positive,
    ast.USub: operator.neg,
}


def parse_arithmetic(text: str, operands: Mapping[str, Column]) -> Column:
    """Parse ``text`` into a floating-point column expression over the named operands.

    A null input or a zero divisor yields null, and NaN propagates. Raises ValueError if the
    expression is malformed.
    """
    if not isinstance(text, str):
        raise ValueError("an expression must be text")
    tokens = []
    for number, symbol, name in _TOKEN.findall(text):
        if name and name not in operands:
            raise ValueError(f"{name!r} is not an operand, in {text!r}")
        # Quote numbers because Python's literal syntax differs: it rejects 007 and accepts 0x1F.
        tokens.append(f"('{number}')" if number else symbol or name)
    try:
        return _ast_to_column(ast.parse(" ".join(tokens), mode="eval").body, operands)
    except (SyntaxError, RecursionError) as error:
        raise ValueError(f"not well-formed arithmetic: {text!r}") from error


def _ast_to_column(node: ast.expr, operands: Mapping[str, Column]) -> Column:
    match node:
        case ast.Name(name):
            return operands[name]
        case ast.Constant(str(number)):
            return lit(float(number))
        case ast.UnaryOp(op, operand):
            return _OPERATIONS[type(op)](_ast_to_column(operand, operands))
        case ast.BinOp(left, op, right):
            return _OPERATIONS[type(op)](
                _ast_to_column(left, operands), _ast_to_column(right, operands)
            )
    raise SyntaxError(type(node).__name__)
