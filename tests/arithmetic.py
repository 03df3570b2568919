"""A reference formula evaluator built on Python's parser, and a random formula generator."""

import ast
import math
import operator
import re

_NUMBER = re.compile(r"([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?")
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: operator.truediv,
    ast.UAdd: operator.pos,
    ast.USub: operator.neg,
}
_CALLS = {
    ("exp", 1): math.exp,
    ("ln", 1): math.log,
    ("sqrt", 1): math.sqrt,
    ("raiz", 1): math.sqrt,
    ("abs", 1): abs,
    ("pow", 2): math.pow,
    ("potencia", 2): math.pow,
}
_DIAMETERS = ("diam", "diametro", "diámetro", "dn", "dap")
_HEIGHTS = ("alt", "altura", "ht")


def _step(function, *arguments):
    try:
        result = None if None in arguments else function(*arguments)
    except (ArithmeticError, ValueError):
        return None
    return result if result is not None and math.isfinite(result) else None


def _value(node, variables):
    match node:
        case ast.Constant(float(number)):
            return _step(float, number)
        case ast.Name(name):
            return _step(float, variables[name])
        case ast.UnaryOp(op, operand):
            return _step(_OPERATORS[type(op)], _value(operand, variables))
        case ast.BinOp(left, op, right):
            return _step(
                _OPERATORS[type(op)], _value(left, variables), _value(right, variables)
            )
        case ast.Call(ast.Name(name), arguments, []):
            return _step(
                _CALLS[name, len(arguments)], *(_value(a, variables) for a in arguments)
            )
    raise SyntaxError(node)


def evaluate(formula, diam, alt):
    """Evaluate a formula for one tree and return (status, value)."""
    text = " ".join((formula or "").lower().split())
    if not text:
        return "missing_equation", None
    # Reject comments, trailing commas and parenthesized function names, which Python would accept.
    if re.search(r"[^a-zá0-9 .,()+*/-]|, ?\)|\) ?\(", text):
        return "unsupported", None
    text = _NUMBER.sub(
        lambda number: f" {float(number[0])!r} ".replace("inf", "1e999"), text
    )
    variables = {**dict.fromkeys(_DIAMETERS, diam), **dict.fromkeys(_HEIGHTS, alt)}
    try:
        value = _value(ast.parse(text.strip(), mode="eval").body, variables)
    except (SyntaxError, KeyError):
        return "unsupported", None
    return "undefined" if value is None else "ok", value


def random_formula(rng, depth=3):
    """Generate a well-formed formula using any of the supported syntax variants."""
    if depth == 0 or rng.random() < 0.15:
        numbers = ("0", "1", "2", "3.", ".5", "0.25", "1.5E-2", "007", "1e308", "1e999")
        return rng.choice(
            [*numbers, "Diam", "DIÁMETRO", "dap", "DN", "Alt", "altura", "Ht"]
        )
    operators = (
        "{}+{}",
        "{} - {}",
        "{}*{}",
        "{} * {}",
        "{}/{}",
        "({})",
        "-{}",
        "+{}",
        "({}-{})",
    )
    calls = ("Exp({})", "LN ({})", "raiz({})", "sqrt( {} )", "abs({})")
    powers = ("pow({},{})", "Potencia({}, {})")
    operands = (random_formula(rng, depth - 1) for _ in range(2))
    return rng.choice([*operators, *calls, *powers]).format(*operands)


def inject_typo(rng, formula):
    """Return the formula with one random typo; the result may still be well-formed."""
    pos = rng.randrange(len(formula))
    return (
        formula[:pos]
        + rng.choice(["", *"(),*+-^ .e#x1"])
        + formula[pos + rng.randrange(2) :]
    )
