"""Jobs that compose the operators into loads, audits and reports."""
