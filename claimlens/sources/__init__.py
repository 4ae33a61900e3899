"""Readers and writers: input tables, XLSX workbooks, payment files, reports and working storage."""
