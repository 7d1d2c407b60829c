"""Readers and writers for stop records, crime tables and crime spreadsheets."""
