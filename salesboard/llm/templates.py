"""A small sandboxed template language for chat formats, compiled to closures.

A template has text, ``{{ value }}`` and these blocks:

* ``{% for turn in turns %} ... {% endfor %}`` - once, around what each turn
  gives; text before and after it opens and closes a conversation.
* ``{% if value %} ... {% elif value %} ... {% else %} ... {% endif %}``
* ``{% generation %} ... {% endgeneration %}`` - text the model learns to write.

Values are quoted strings, ``turn.role``, ``turn.text``, ``loop.first`` and
``loop.last``, compared by ``==`` and ``!=``, joined by ``~``, combined by
``and``, ``or``, ``not`` and brackets, and changed by filters: ``| guard``
(escape control strings), ``trim``, ``upper``, ``lower``. Nothing else can be
named or called, so a template can reach no Python object.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
SYMBOLS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([\w.]+)|(==|!=|[~|()]))")
NAMES = ("turn.role", "turn.text", "loop.first", "loop.last")


class TemplateError(ValueError):
    """A template that the language doesn't allow."""


@dataclass
class Node:
    """A part of the syntax tree. ``kind`` is const, name, call, text, value,
    if or generation; constants hold their ``value``."""

    kind: str
    value: object = None
    parts: list = field(default_factory=list)


class Guard:
    """Escapes control strings inside texts, reversibly.

    A backslash follows the first character of each control string, and every
    backslash of the text is doubled.
    """

    def __init__(self, controls: tuple[str, ...]):
        if any(len(c) < 2 or "\\" in c for c in controls):
            raise TemplateError("control strings have two characters or more and no backslash")
        starts = "|".join(map(re.escape, controls)) or r"(?!)"
        self.found = re.compile(rf"\\|(?={starts}).", re.S)

    def escape(self, text: str) -> str:
        return self.found.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


def _functions(guard: Guard) -> dict[str, Callable]:
    return {"guard": lambda a: guard.escape(str(a)), "trim": lambda a: str(a).strip(),
            "upper": lambda a: str(a).upper(), "lower": lambda a: str(a).lower(),
            "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": lambda a, b: f"{a}{b}",
            "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a}


class _Expression:
    """Reads one expression; binary operators by rising precedence."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("~",))

    def __init__(self, source: str):
        self.symbols, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = SYMBOLS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text: {source[at:]!r}")
            self.symbols.append(found.group().strip())
            at = found.end()
        self.symbols.append("")

    def take(self) -> str:
        return self.symbols.pop(0)

    def whole(self) -> Node:
        node = self.level(0)
        if self.symbols != [""]:
            raise TemplateError(f"unexpected {self.symbols[0]!r}")
        return node

    def level(self, n: int) -> Node:
        if n == len(self.LEVELS):
            return self.single()
        node = self.level(n + 1)
        while self.symbols[0] in self.LEVELS[n]:
            node = Node("call", self.take(), [node, self.level(n + 1)])
        return node

    def single(self) -> Node:
        symbol = self.take()
        if symbol == "not":
            return Node("call", "not", [self.single()])
        if symbol == "(":
            node = self.level(0)
            if self.take() != ")":
                raise TemplateError("missing )")
        elif symbol[:1] in ("'", '"'):
            node = Node("const", symbol[1:-1])
        elif symbol in NAMES:
            node = Node("name", symbol)
        else:
            raise TemplateError(f"unknown name {symbol!r}")
        while self.symbols[0] == "|":
            self.take()
            name = self.take()
            if name not in ("guard", "trim", "upper", "lower"):
                raise TemplateError(f"unknown filter {name!r}")
            node = Node("call", name, [node])
        return node


def _parse(tokens: list[str], ends: tuple[str, ...]) -> tuple[list[Node], str]:
    """Nodes up to one of the ``ends`` tags, and that tag."""
    nodes: list[Node] = []
    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            nodes.append(Node("value", parts=[_Expression(token[2:-2]).whole()]))
        elif not token.startswith("{%"):
            nodes.append(Node("text", token))
        else:
            tag = " ".join(token[2:-2].split())
            word, _, rest = tag.partition(" ")
            if word in ends:
                return nodes, tag
            if tag == "for turn in turns":
                nodes.append(Node("for", parts=_parse(tokens, ("endfor",))[0]))
            elif tag == "generation":
                nodes.append(Node("generation", parts=_parse(tokens, ("endgeneration",))[0]))
            elif word == "if":
                branches = []
                while word in ("if", "elif"):
                    body, tag = _parse(tokens, ("elif", "else", "endif"))
                    branches.append((_Expression(rest).whole(), body))
                    word, _, rest = tag.partition(" ")
                if word == "else":
                    branches.append((Node("const", True), _parse(tokens, ("endif",))[0]))
                nodes.append(Node("if", parts=branches))
            else:
                raise TemplateError(f"unknown tag {tag!r}")
    if ends != ("",):
        raise TemplateError(f"missing {' or '.join(ends)}")
    return nodes, ""


class Template:
    """A compiled chat template."""

    def __init__(self, source: str, controls: tuple[str, ...] = ()):
        self.functions = _functions(Guard(controls))
        nodes, _ = _parse([t for t in TAGS.split(source) if t], ("",))
        at = [i for i, node in enumerate(nodes) if node.kind == "for"]
        if len(at) != 1:
            raise TemplateError("a template has one loop over turns, outside other blocks")
        self.opening = self._compile(nodes[:at[0]])
        self.turn = self._compile(nodes[at[0]].parts)
        self.closing = self._compile(nodes[at[0] + 1:])

    def _fold(self, node: Node) -> Node:
        """An expression with its constant parts worked out."""
        if node.kind != "call":
            return node
        parts = [self._fold(p) for p in node.parts]
        if all(p.kind == "const" for p in parts):
            return Node("const", self.functions[node.value](*(p.value for p in parts)))
        return Node("call", node.value, parts)

    def _folded(self, nodes: list[Node]) -> list[Node]:
        """Blocks with constant values as text, decided branches taken, and
        neighbouring text joined."""
        out: list[Node] = []
        for node in nodes:
            if node.kind == "for":
                raise TemplateError("the loop over turns can't be inside another block")
            new = [node]
            if node.kind == "value":
                value = self._fold(node.parts[0])
                new = [Node("text", str(value.value)) if value.kind == "const" else Node("value", parts=[value])]
            elif node.kind == "generation":
                new = [Node("generation", parts=self._folded(node.parts))]
            elif node.kind == "if":
                open_branches = []
                for test, body in node.parts:
                    test = self._fold(test)
                    if test.kind != "const" or test.value:
                        open_branches.append((test, self._folded(body)))
                    if test.kind == "const" and test.value:
                        break
                decided = open_branches and open_branches[0][0].kind == "const"
                new = open_branches[0][1] if decided else [Node("if", parts=open_branches)] if open_branches else []
            for part in new:
                if part.kind == "text" and out and out[-1].kind == "text":
                    out[-1] = Node("text", out[-1].value + part.value)
                else:
                    out.append(part)
        return out

    def _value(self, node: Node) -> Callable[[dict], object]:
        if node.kind == "const":
            return lambda scope, value=node.value: value
        if node.kind == "name":
            return lambda scope, name=node.value: scope[name]
        function, parts = self.functions[node.value], [self._value(p) for p in node.parts]
        if len(parts) == 1:
            return lambda scope, part=parts[0]: function(part(scope))
        return lambda scope, a=parts[0], b=parts[1]: function(a(scope), b(scope))

    def _compile(self, nodes: list[Node]) -> Callable[[dict, bool, list], None]:
        """A closure that appends (text, learned) pairs to a list."""
        steps = []
        for node in self._folded(nodes):
            if node.kind == "text":
                steps.append(lambda scope, learned, out, text=node.value: out.append((text, learned)))
            elif node.kind == "value":
                steps.append(lambda scope, learned, out, value=self._value(node.parts[0]):
                             out.append((str(value(scope)), learned)))
            elif node.kind == "generation":
                steps.append(lambda scope, learned, out, body=self._compile(node.parts): body(scope, True, out))
            else:
                branches = [(self._value(test), self._compile(body)) for test, body in node.parts]
                steps.append(lambda scope, learned, out, branches=branches: next(
                    (body for test, body in branches if test(scope)), lambda *_: None)(scope, learned, out))

        def run(scope: dict, learned: bool, out: list) -> None:
            for step in steps:
                step(scope, learned, out)

        return run

    def render(self, role: str, text: str, first: bool, last: bool) -> list[tuple[str, bool]]:
        """The pieces that a turn adds to its conversation, each with whether
        the model learns to write it."""
        scope = dict(zip(NAMES, (role, text, first, last)))
        out: list[tuple[str, bool]] = []
        for wanted, part in ((first, self.opening), (True, self.turn), (last, self.closing)):
            if wanted:
                part(scope, False, out)
        return out
