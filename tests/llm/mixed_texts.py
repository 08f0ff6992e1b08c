"""Code, tables, queries and formulas, made up for tests of filters that must leave them alone."""

from __future__ import annotations

import random

NAMES = "price total rate weight month region index value count order matrix buffer result offset limit batch".split()


def code(rng: random.Random) -> str:
    lines = []
    for _ in range(rng.randrange(3, 12)):
        a, b, c = rng.sample(NAMES, 3)
        lines.append(rng.choice([
            f"def {a}_{b}({c}, {a}=None):\n    return [x ** 2 for x in {c} if x != {rng.randrange(9)}]",
            f"{a} = {b}[{rng.randrange(99)}] + {c} * {rng.random():.3f}  # {b} per {c}",
            f"if {a} >= {b} and not {c}:\n    {a} -= 1\nelse:\n    print(f'{{{a}}} {{{b}}}')",
            f"for {a} in range({rng.randrange(99)}):\n    {b}['{c}'] += {a} % {rng.randrange(2, 9)}"]))
    return "\n".join(lines)


def numbers(rng: random.Random) -> str:
    bar = rng.choice([" ", " | ", "\t", ", "])
    rows = [bar.join(rng.sample(NAMES, 4))]
    rows += [bar.join(f"{rng.random() * 100:.{rng.randrange(3)}f}" for _ in range(4)) for _ in range(rng.randrange(5, 40))]
    return "\n".join(rows)


def query(rng: random.Random) -> str:
    a, b, c = rng.sample(NAMES, 3)
    text = (f"SELECT {a}, SUM({b}) AS {b}_{rng.randrange(99)} FROM {c}_{rng.randrange(99)} t JOIN {a}s u ON t.id = u.{a}_id "
            f"WHERE {b} > {rng.randrange(999)} AND {c} <> '{a}' GROUP BY {a} HAVING COUNT(*) >= {rng.randrange(9)} ORDER BY 2;")
    return text.upper() if rng.random() < 0.5 else text


def formula(rng: random.Random) -> str:
    x, y, z = rng.sample("abcdefghkmnpqrstuvwxyz", 3)
    return " ".join(rng.choice([
        f"\\frac{{{x}^{rng.randrange(9)}}}{{{y} + {z}}} = \\sum_{{{x}=0}}^{{n}} {y}_{x} {z}^{x}",
        f"{x} + {y} + {z} = {rng.randrange(99)}", f"$$ \\int_0^1 {x}({y}) d{y} \\leq {z} $$",
        f"\\sqrt{{{x}^2 + {y}^2}} \\geq |{z}|"]) for _ in range(rng.randrange(3, 15)))


def mixed_texts(n: int, seed: int = 6) -> list[str]:
    """``n`` texts of each kind."""
    rng = random.Random(seed)
    return [kind(rng) for kind in (code, numbers, query, formula) for _ in range(n)]
