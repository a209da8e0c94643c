"""Retail: normalize invoice lines into customers, products, invoices and order details."""
