"""Portuguese names for the seven refresh tables, as expected by the head office's existing dashboards."""

from sellthrough.sources.stores import TableMapping


def _ranking_mapping(table: str, period_col: str) -> TableMapping:
    return TableMapping(
        table,
        {
            "distributor": "NM_DISTRIBUICAO",
            "period": period_col,
            "seller": "Vendedor",
            "revenue": "Valor",
            "rank": "Rank",
        },
    )


# Portuguese table and column names, with columns listed in their stored order.
PORTUGUESE_NAMES = {
    "sales": TableMapping(
        "vendas",
        {
            "sale_date": "DATA_VENDA",
            "distributor_id": "COD_DISTRIBUICAO",
            "customer_id": "CLIENTE",
            "seller": "NM_VENDEDOR",
            "quantity": "QT_VENDA",
            "amount": "VL_VENDA",
        },
    ),
    "distributors": TableMapping(
        "distribuidores",
        {"distributor_id": "COD_DISTRIBUICAO", "distributor": "NM_DISTRIBUICAO"},
    ),
    "new_customers": TableMapping(
        "novos_clientes", {"distributor": "NM_DISTRIBUICAO", "customer_id": "CLIENTE"}
    ),
    "selling_days": TableMapping(
        "dias_vendas_distribuidores",
        {
            "distributor": "NM_DISTRIBUICAO",
            "year_month": "ano_mes",
            "total_days": "dias_totais",
            "active_days": "dias_com_venda",
            "idle_days": "dias_sem_venda",
        },
    ),
    "ranking_month": _ranking_mapping("ranking_mensal", "Mes"),
    "ranking_quarter": _ranking_mapping("ranking_trimestral", "Quarter"),
    "ranking_year": _ranking_mapping("ranking_anual", "Ano"),
}
