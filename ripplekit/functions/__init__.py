"""Column expressions shared by the jobs: JVM-compatible string handling and time arithmetic."""

from ripplekit.functions.text import jvm_split, utf16_length, integer_text
from ripplekit.functions.time import epoch_millis, from_millis, floor_div

__all__ = ["jvm_split", "utf16_length", "integer_text", "epoch_millis", "from_millis", "floor_div"]
