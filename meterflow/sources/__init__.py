"""Inputs and outputs: declared tables, workbooks, text sheets, the snapshot feed and results."""
