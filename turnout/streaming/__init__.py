"""Tables updated incrementally from scans, till events and corrections."""
