"""DataFrame -> DataFrame operators; none of them runs an action except the bounded size checks."""
