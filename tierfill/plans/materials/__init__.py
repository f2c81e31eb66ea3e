"""Clear-to-build planning for any product using a multi-level bill of materials (BOM)."""
