"""Full texts of common licences, each in a file named after its SPDX identifier."""

from __future__ import annotations

from importlib import resources


def full_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of every file, by name."""
    files = sorted((p for p in resources.files(__package__).iterdir() if p.name.endswith(".txt")), key=lambda p: p.name)
    return [(p.name.removesuffix(".txt"), p.read_text(encoding="utf-8")) for p in files]
