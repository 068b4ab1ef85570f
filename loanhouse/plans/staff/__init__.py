"""Advisers and collectors: containment factors, the weekly allowance and bucket assignments."""
