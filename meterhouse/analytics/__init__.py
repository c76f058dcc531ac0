"""Data marts, dashboard reports and other analyses, each computed from a star schema."""
