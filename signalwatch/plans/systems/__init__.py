"""Health assessments for other systems: sites with configurable rules and online platforms."""
