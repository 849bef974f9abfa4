"""Pageloom turns landed JSON exports of linked workbook tables into flat tables on Spark."""
