"""Readers and writers for event files, flat tables, dataset split directories and JSON documents."""
