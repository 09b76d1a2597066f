"""Policy portfolio analytics: retention, renewals, premium movements and product holdings."""
