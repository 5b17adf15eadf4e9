"""Fast approximations, with documented error, of metrics that are expensive to compute exactly."""
