"""Enum codes stored in the account tables."""

from enum import IntEnum

LOT_SIZE = 100  # shares


class Side(IntEnum):
    """Values of the `trade_type` column."""

    BUY = 0
    SELL = 1


class Status(IntEnum):
    """Values of an order's `status` column."""

    PENDING = 0
    FILLED = 1
    EXPIRED = 2


class Reason(IntEnum):
    """Flags in a trade's `reason` bitmask. The lowercase names are used as report labels."""

    STOP_LOSS = 1
    BELOW_MA20 = 2
    MAX_HOLD = 4
    BELOW_MID_BAND = 8
    BEAR_PATTERN = 16
    MACD_FALLING = 32
    ORDER_FILLED = 64


EXIT_REASONS = tuple(reason for reason in Reason if reason is not Reason.ORDER_FILLED)
