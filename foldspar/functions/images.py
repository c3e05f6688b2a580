"""Expressions for decoded images, stored as one array of 8-bit values per colour channel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean and standard deviation of each channel in ImageNet, which pretrained networks expect.
CHANNEL_STATS = {"red": (0.485, 0.229), "green": (0.456, 0.224), "blue": (0.406, 0.225)}


def standardize_channel(values: Column, mean: float, std: float) -> Column:
    """Scale a channel from 0..255 to 0..1, then subtract `mean` and divide by `std`."""
    return F.transform(values, lambda value: ((value / 255 - mean) / std).cast("float"))
