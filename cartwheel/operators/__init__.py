"""Distributed operators shared by the retail stages."""
