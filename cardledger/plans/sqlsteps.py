"""Named SQL steps composed into one self-contained ``WITH`` query.

The jobs keep a DuckDB formulation of what they compute beside their Spark code; the tests run
it over the same feeds to check the Spark result. Steps name the steps they read.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SqlStep:
    name: str
    body: str
    needs: tuple["SqlStep", ...] = ()


def with_steps(final: str, *steps: SqlStep) -> str:
    """``WITH`` every step the final query needs, in dependency order, then ``final``."""
    ordered: list[SqlStep] = []
    seen: set[str] = set()

    def visit(step: SqlStep) -> None:
        if step.name in seen:
            return
        for dep in step.needs:
            visit(dep)
        seen.add(step.name)
        ordered.append(step)

    for step in steps:
        visit(step)
    if not ordered:
        return final
    return "WITH " + ",\n".join(f"{s.name} AS (\n{s.body}\n)" for s in ordered) + "\n" + final
