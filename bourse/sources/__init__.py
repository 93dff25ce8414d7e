"""Schemas, landed-table readers and the on-disk layout of the layered store."""
