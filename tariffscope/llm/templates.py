"""A small template language for formatting conversations, compiled to closures.

``{{ expression }}`` writes a value.  ``{% for x in xs %}``, ``{% if a %}`` with
``elif`` and ``else``, and ``{% generation %}`` enclose parts of a template and
end with ``{% endfor %}`` and so on.  What a generation block writes is marked
as text to learn from.  Expressions have strings, numbers, names, ``.field``,
``==``, ``!=``, ``not``, ``and``, ``or``, ``+``, brackets and ``| filter``.

Templates can't reach Python objects: fields are read from mappings only, and
filters come from a fixed table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

#: All control strings of a template begin with this; escaped text never contains it.
CONTROL = "<|"

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|()+]))""")


def escape(text: str) -> str:
    """Break up control strings, so that ``unescape`` gives the text back."""
    return text.replace("\\", "\\\\").replace(CONTROL, "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """A template that does not follow the language."""


@dataclass
class Output:
    """Text written so far and the ranges of code points marked as generated."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    marks: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


class _Expression:
    """Parses one expression into nested tuples: (kind, operands...)."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))

    def take(self, *texts: str) -> str:
        kind, text = self.tokens[0]
        if kind in (3, 4) and text in texts:
            self.tokens.pop(0)
            return text
        return ""

    def whole(self) -> tuple:
        tree = self.either()
        if len(self.tokens) > 1:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def either(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = ("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.take("and"):
            left = ("and", left, self.negated())
        return left

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        left = self.added()
        sign = self.take("==", "!=")
        return (sign, left, self.added()) if sign else left

    def added(self) -> tuple:
        left = self.filtered()
        while self.take("+"):
            left = ("+", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        value = self.value()
        while sign := self.take(".", "|"):
            name = self.tokens.pop(0)[1]
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"no filter named {name!r}")
            value = ("field" if sign == "." else "filter", value, ("constant", name))
        return value

    def value(self) -> tuple:
        if self.take("("):
            inner = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return inner
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1]))
        if kind == 2:
            return ("constant", int(text))
        if kind == 3:
            return ("name", text)
        raise TemplateError(f"expected a value, found {text!r}")


_OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: f"{a}{b}",
    "or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a,
    "filter": lambda value, name: FILTERS[name]("" if value is None else str(value)),
    "field": lambda value, name: value.get(name) if isinstance(value, Mapping) else None,
}


def fold(tree: tuple) -> tuple:
    """Replace operations on constants by their results."""
    if tree[0] in ("constant", "name"):
        return tree
    operands = [fold(x) for x in tree[1:]]
    if all(x[0] == "constant" for x in operands):
        return ("constant", _OPERATIONS[tree[0]](*[x[1] for x in operands]))
    return (tree[0], *operands)


def _evaluator(tree: tuple) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "constant":
        return lambda names, value=tree[1]: value
    if kind == "name":
        return lambda names, name=tree[1]: names.get(name)
    do, operands = _OPERATIONS[kind], [_evaluator(x) for x in tree[1:]]
    if len(operands) == 1:
        return lambda names, a=operands[0]: do(a(names))
    return lambda names, a=operands[0], b=operands[1]: do(a(names), b(names))


def parse(source: str) -> list[tuple]:
    """The template as a tree: text, write, for, if and generation nodes."""
    root: list[tuple] = []
    open_blocks: list[tuple[str, list]] = [("", root)]
    at = 0

    def text(until: int) -> None:
        if until > at:
            open_blocks[-1][1].append(("write", ("constant", source[at:until])))

    for part in _PARTS.finditer(source):
        text(part.start())
        at = part.end()
        if part[1] is not None:
            open_blocks[-1][1].append(("write", fold(_Expression(part[1]).whole())))
            continue
        word, _, rest = part[2].strip().partition(" ")
        body: list[tuple] = []
        if word == "for":
            name, sep, items = rest.partition(" in ")
            if not sep or not name.strip().isidentifier():
                raise TemplateError(f"not a loop: {part[2]!r}")
            open_blocks[-1][1].append(("for", name.strip(), fold(_Expression(items).whole()), body))
        elif word == "if":
            branches = [(fold(_Expression(rest).whole()), body)]
            open_blocks[-1][1].append(("if", branches))
        elif word == "generation":
            open_blocks[-1][1].append(("generation", body))
        elif word in ("elif", "else") and open_blocks[-1][0] == "if":
            open_blocks.pop()
            condition = fold(_Expression(rest).whole()) if word == "elif" else ("constant", True)
            open_blocks[-1][1][-1][1].append((condition, body))
            word = "if"
        elif word == f"end{open_blocks[-1][0]}" and len(open_blocks) > 1:
            open_blocks.pop()
            continue
        else:
            raise TemplateError(f"unexpected {part[2].strip()!r}")
        open_blocks.append((word, body))
    text(len(source))
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1][0]} does not end")
    return root


def _runner(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node: tuple) -> Callable[[dict, Output], None]:
    if node[0] == "write":
        if node[1][0] == "constant":
            return lambda names, out, text=str(node[1][1]): out.write(text)
        value = _evaluator(node[1])
        return lambda names, out: out.write("" if (v := value(names)) is None else str(v))
    if node[0] == "for":
        name, items, body = node[1], _evaluator(node[2]), _runner(node[3])

        def loop(names: dict, out: Output) -> None:
            for item in items(names) or ():
                body({**names, name: item}, out)

        return loop
    if node[0] == "if":
        branches = [(_evaluator(condition), _runner(body)) for condition, body in node[1]]

        def choose(names: dict, out: Output) -> None:
            for condition, body in branches:
                if condition(names):
                    return body(names, out)

        return choose
    body = _runner(node[1])

    def generation(names: dict, out: Output) -> None:
        start = out.size
        body(names, out)
        out.marks.append((start, out.size))

    return generation


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of named values that gives the text and its generated ranges."""
    run = _runner(parse(source))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(names, out)
        return "".join(out.parts), out.marks

    return render
