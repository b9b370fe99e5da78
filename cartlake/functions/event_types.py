"""The five shop event types and their funnel stages.

Override a type's name with ``spark.cartlake.eventType.<kind>``, for example
``spark.cartlake.eventType.purchase=order_placed``. Matching is exact, including case and whitespace.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col

from cartlake.session import get_setting


class EventType(Enum):
    """Shop event types, with their default ``event_type`` strings as values."""

    VIEW = "view_product"
    ADD = "agregar_carrito"
    CHANGE = "modificar_carrito"
    REMOVE = "eliminar_carrito"
    PURCHASE = "compra"

    @property
    def event_type(self) -> str:
        return get_setting(f"eventType.{self.name.lower()}", self.value)


FUNNEL_STAGES = {
    "views": (EventType.VIEW,),
    "adds": (EventType.ADD, EventType.CHANGE),
    "buys": (EventType.PURCHASE,),
}

# Maps each conversion ratio to its (from_stage, to_stage) pair.
CONVERSIONS = {
    "view_to_add": ("views", "adds"),
    "add_to_buy": ("adds", "buys"),
    "view_to_buy": ("views", "buys"),
}


def is_event_type(*event_types: EventType) -> Column:
    return col("event_type").isin([member.event_type for member in event_types])


def is_stage(stage: str) -> Column:
    return is_event_type(*FUNNEL_STAGES[stage])


def is_purchase() -> Column:
    return is_event_type(EventType.PURCHASE)
