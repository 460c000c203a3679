"""Readers, writers and catalog tables for purchase data and its dimensions."""
