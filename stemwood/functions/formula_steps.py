"""Parse a valid formula into an array of steps and evaluate it with SQL ``aggregate``.

A step is one token of the formula with its preceding operator and signs, such as ``*-1.5``,
``+diam`` or ``/ln(``. Subtraction is treated as addition with the opposite sign.

The accumulator holds the ``total`` of the completed terms, the running product of the current
``term``, and a stack of enclosing states (``parked``)::

    2 + 3 * sqrt( 16 )      total  term  parked
    2                         0      2
      + 3                     2      3
          * sqrt(             0      0   2, 3, "*sqrt("
                  16          0     16   2, 3, "*sqrt("
                     )        0      4   2, 3, "*sqrt("
                     resume   2     12
"""

from stemwood.functions.conditions import finite_or_null
from stemwood.functions.numbers import UNSIGNED_DECIMAL

# Inserted after each closing parenthesis: pops the stack and applies the result to that state.
_RESUME = "]"

# Capture groups: operator, signs, item.
STEP_PATTERN = rf"([*/]?)([-+]*+)({UNSIGNED_DECIMAL}|[a-z]++\(?|.)"

# Steps are encoded numerically. Any item not listed here is a numeric literal and has code 0.
_STEP_ITEMS = (
    "diam",
    "alt",
    _RESUME,
    ")",
    ",",
    "(",
    "exp(",
    "ln(",
    "sqrt(",
    "abs(",
    "pow(",
)
_ITEM_CODES = {item: code for code, item in enumerate(_STEP_ITEMS, start=1)}
_ADD, _MULTIPLY, _DIVIDE = range(3)


def parse_steps(normalized: str) -> str:
    """Build a SQL expression that parses a normalized formula into steps.

    ``operator`` and ``item`` are codes; ``value`` is the signed number for a numeric literal, and
    just the sign otherwise.
    """
    text = f"replace({normalized}, ')', '){_RESUME}')"
    groups = ", ".join(
        f"regexp_extract_all({text}, r'{STEP_PATTERN}', {group})" for group in (1, 2, 3)
    )
    operator, signs, item = (f"part.`{i}`" for i in range(3))
    return f"""transform(arrays_zip({groups}), part -> named_struct(
        'operator', decode({operator}, '*', {_MULTIPLY}, '/', {_DIVIDE}, {_ADD}),
        'item', array_position(array{_STEP_ITEMS}, {item}),
        'value', IF(length(replace({signs}, '+')) % 2 = 0, 1D, -1D)
            * IF({item} IN {_STEP_ITEMS}, 1D, double({item}))
    ))"""


def evaluate_steps(steps: str, diam: str, alt: str) -> str:
    """Build a SQL expression that evaluates the steps for a diameter and height.

    Infinity and NaN propagate through most operations, so they are checked only where they could
    be lost: in a divisor, and in the arguments of ``exp`` and ``pow``.
    """
    operand = f"""step.value * CASE step.item
        WHEN {_ITEM_CODES["diam"]} THEN {diam} WHEN {_ITEM_CODES["alt"]} THEN {alt} ELSE 1D END"""
    subtotal = "at.total + at.term"
    top_frame = "at.parked[0]"
    popped_stack = "slice(at.parked, 2, size(at.parked))"
    call_result = f"""{top_frame}.step.value * CASE {top_frame}.step.item
        WHEN {_ITEM_CODES["pow("]} THEN pow({top_frame}.base, {finite_or_null(subtotal)})
        WHEN {_ITEM_CODES["exp("]} THEN exp({finite_or_null(subtotal)})
        WHEN {_ITEM_CODES["ln("]} THEN ln({subtotal})
        WHEN {_ITEM_CODES["sqrt("]} THEN sqrt({subtotal})
        WHEN {_ITEM_CODES["abs("]} THEN abs({subtotal})
        ELSE {subtotal} END"""
    resumed_state = _apply_operator(
        top_frame, f"{top_frame}.step", "at.term", popped_stack
    )
    empty_stack = (
        f"slice({_build_stack_frame('0D', '0D', f'get({steps}, 0)', '0D')}, 1, 0)"
    )
    pushed_stack = (
        f"{_build_stack_frame('at.total', 'at.term', 'step', '0D')} || at.parked"
    )
    frame_with_base = _build_stack_frame(
        f"{top_frame}.total",
        f"{top_frame}.term",
        f"{top_frame}.step",
        finite_or_null(subtotal),
    )
    return f"""aggregate(
        {steps},
        {_build_state("0D", "0D", empty_stack)},
        (at, step) -> CASE
            WHEN step.item <= {_ITEM_CODES["alt"]} THEN {_apply_operator("at", "step", operand, "at.parked")}
            WHEN step.item = {_ITEM_CODES[_RESUME]} THEN {resumed_state}
            WHEN step.item = {_ITEM_CODES[")"]} THEN {_build_state("0D", call_result, "at.parked")}
            WHEN step.item = {_ITEM_CODES[","]} THEN {_build_state("0D", "0D", f"{frame_with_base} || {popped_stack}")}
            ELSE {_build_state("0D", "0D", pushed_stack)}
        END,
        at -> {subtotal}
    )"""


def _apply_operator(state: str, step: str, value: str, stack: str) -> str:
    """Build the next state by applying the step's operator to the current state and a value."""
    total, term = f"{state}.total", f"{state}.term"
    new_term = f"""CASE {step}.operator
        WHEN {_MULTIPLY} THEN {term} * ({value}) WHEN {_ADD} THEN {value}
        ELSE try_divide({term}, {finite_or_null(value)}) END"""
    return _build_state(
        f"IF({step}.operator = {_ADD}, {total} + {term}, {total})", new_term, stack
    )


def _build_state(total: str, term: str, stack: str) -> str:
    return f"named_struct('total', {total}, 'term', {term}, 'parked', {stack})"


def _build_stack_frame(total: str, term: str, step: str, base: str) -> str:
    return f"array(named_struct('total', {total}, 'term', {term}, 'step', {step}, 'base', {base}))"
