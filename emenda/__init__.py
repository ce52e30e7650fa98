"""Editable tables on Spark: user edits are stored separately from upstream source rows and merged on read."""

from emenda.model.spec import ObjectType, Property
from emenda.operators.layer import Layer
from emenda.session import build_session
from emenda.sources.warehouse import Warehouse

__all__ = ["Layer", "ObjectType", "Property", "Warehouse", "build_session"]
