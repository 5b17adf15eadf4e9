"""Field operations reports: staff performance, scheduling conflicts and supply usage."""
